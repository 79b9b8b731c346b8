WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp,
                   (DATE '1970-01-01' + CAST(floor((timeStamp + 8 * 3600000) / 86400000) AS INTEGER)) AS date
            FROM device_events),
s AS (SELECT deviceId, date, eventId, (timeStamp, recordId) AS pos FROM ev
      WHERE eventId IN ('productView', 'addCart', 'submitOrder', 'payOrder')),
dd AS (SELECT DISTINCT deviceId, date FROM s),
d AS (
  SELECT v.deviceId, v.date,
    EXISTS (SELECT 1 FROM s a WHERE a.deviceId = v.deviceId AND a.date = v.date AND a.eventId = 'productView') AS d1,
    EXISTS (SELECT 1 FROM s a, s b WHERE a.deviceId = v.deviceId AND b.deviceId = v.deviceId AND a.date = v.date AND b.date = v.date
            AND a.eventId = 'productView' AND b.eventId = 'addCart' AND a.pos < b.pos) AS d2,
    EXISTS (SELECT 1 FROM s b WHERE b.deviceId = v.deviceId AND b.date = v.date AND b.eventId = 'addCart'
            AND EXISTS (SELECT 1 FROM s a WHERE a.deviceId = v.deviceId AND a.date = v.date AND a.eventId = 'productView' AND a.pos < b.pos)
            AND EXISTS (SELECT 1 FROM s c WHERE c.deviceId = v.deviceId AND c.date = v.date AND c.eventId = 'submitOrder' AND c.pos > b.pos)) AS d3,
    EXISTS (SELECT 1 FROM s c WHERE c.deviceId = v.deviceId AND c.date = v.date AND c.eventId = 'submitOrder'
            AND EXISTS (SELECT 1 FROM s x WHERE x.deviceId = v.deviceId AND x.date = v.date AND x.eventId = 'payOrder' AND x.pos > c.pos)
            AND EXISTS (SELECT 1 FROM s b WHERE b.deviceId = v.deviceId AND b.date = v.date AND b.eventId = 'addCart' AND b.pos < c.pos
                        AND EXISTS (SELECT 1 FROM s a WHERE a.deviceId = v.deviceId AND a.date = v.date AND a.eventId = 'productView' AND a.pos < b.pos))) AS d4
  FROM dd v),
days AS (SELECT DISTINCT date FROM ev),
steps(step) AS (VALUES (1), (2), (3), (4))
SELECT days.date, steps.step::INTEGER AS step,
       (SELECT count(*) FROM d WHERE d.date = days.date AND
          CASE steps.step WHEN 1 THEN d1 WHEN 2 THEN d2 WHEN 3 THEN d3 ELSE d4 END)::BIGINT AS devices
FROM days CROSS JOIN steps
