WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos FROM device_events),
s AS (SELECT * FROM ev WHERE eventId = 'search'),
step AS (SELECT * FROM ev WHERE eventId IN ('productClick', 'addCart', 'submitOrder')),
click AS (SELECT s.recordId, min(c.pos) AS pos FROM s JOIN step c ON c.deviceId = s.deviceId AND c.eventId = 'productClick'
          AND c.pos > s.pos AND c.timeStamp <= s.timeStamp + 86400000 GROUP BY s.recordId),
cart AS (SELECT s.recordId, min(c.pos) AS pos FROM s JOIN click k USING (recordId) JOIN step c ON c.deviceId = s.deviceId AND c.eventId = 'addCart'
         AND c.pos > k.pos AND c.timeStamp <= s.timeStamp + 86400000 GROUP BY s.recordId),
pairs AS (SELECT s.recordId, count(*) AS n FROM s JOIN step k ON k.deviceId = s.deviceId AND k.eventId = 'productClick' AND k.pos > s.pos
          JOIN step c ON c.deviceId = s.deviceId AND c.eventId = 'addCart' AND c.pos > k.pos AND c.timeStamp <= s.timeStamp + 86400000
          GROUP BY s.recordId),
follow AS (SELECT recordId, lead(eventId) OVER (PARTITION BY deviceId ORDER BY timeStamp, recordId) AS next_event FROM ev)
SELECT s.recordId, s.deviceId, click.pos[2] AS click_id, cart.pos[2] AS cart_id, coalesce(pairs.n, 0) AS any_matches,
       cart.pos IS NOT NULL AND NOT EXISTS (SELECT 1 FROM step o WHERE o.deviceId = s.deviceId AND o.eventId = 'submitOrder'
                                            AND o.pos > s.pos AND o.pos < cart.pos) AS no_order,
       coalesce(follow.next_event <> 'search', true) AS not_repeated
FROM s LEFT JOIN click USING (recordId) LEFT JOIN cart USING (recordId) LEFT JOIN pairs USING (recordId) JOIN follow USING (recordId)
