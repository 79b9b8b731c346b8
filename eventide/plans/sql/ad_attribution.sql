WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos, properties['ad_id'] AS ad_id,
                   try_cast(properties['amount'] AS DECIMAL(18, 2)) AS amount FROM device_events),
click AS (SELECT * FROM ev WHERE eventId = 'adClick' AND ad_id IS NOT NULL),
credit AS (
  SELECT o.recordId, o.amount, c.ad_id FROM ev o JOIN click c ON c.deviceId = o.deviceId AND c.pos < o.pos
  WHERE o.eventId = 'payOrder' AND c.timeStamp >= o.timeStamp - 86400000
    AND NOT EXISTS (SELECT 1 FROM click l WHERE l.deviceId = o.deviceId AND l.pos > c.pos AND l.pos < o.pos))
SELECT a.ad_id, count(*) FILTER (a.eventId = 'adShow') AS shows, count(*) FILTER (a.eventId = 'adClick') AS clicks,
       (SELECT count(*) FROM credit c WHERE c.ad_id = a.ad_id) AS orders,
       coalesce((SELECT sum(c.amount) FROM credit c WHERE c.ad_id = a.ad_id), 0)::DECIMAL(28, 2) AS revenue
FROM ev a WHERE a.eventId IN ('adShow', 'adClick') AND a.ad_id IS NOT NULL GROUP BY a.ad_id
