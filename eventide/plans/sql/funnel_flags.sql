WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp FROM device_events
            WHERE timeStamp BETWEEN epoch_ms(TIMESTAMP '2025-03-03 00:00:00')
                                AND epoch_ms(TIMESTAMP '2025-03-09 23:59:59.999')
              AND eventId IN ('productView', 'addCart', 'submitOrder', 'payOrder')),
s AS (SELECT deviceId, eventId, (timeStamp, recordId) AS pos FROM ev),
devices AS (SELECT DISTINCT deviceId FROM ev),
d AS (
  SELECT v.deviceId,
    EXISTS (SELECT 1 FROM s a WHERE a.deviceId = v.deviceId AND a.eventId = 'productView') AS d1,
    EXISTS (SELECT 1 FROM s a, s b WHERE a.deviceId = v.deviceId AND b.deviceId = v.deviceId
            AND a.eventId = 'productView' AND b.eventId = 'addCart' AND a.pos < b.pos) AS d2,
    EXISTS (SELECT 1 FROM s b WHERE b.deviceId = v.deviceId AND b.eventId = 'addCart'
            AND EXISTS (SELECT 1 FROM s a WHERE a.deviceId = v.deviceId AND a.eventId = 'productView' AND a.pos < b.pos)
            AND EXISTS (SELECT 1 FROM s c WHERE c.deviceId = v.deviceId AND c.eventId = 'submitOrder' AND c.pos > b.pos)) AS d3,
    EXISTS (SELECT 1 FROM s c WHERE c.deviceId = v.deviceId AND c.eventId = 'submitOrder'
            AND EXISTS (SELECT 1 FROM s x WHERE x.deviceId = v.deviceId AND x.eventId = 'payOrder' AND x.pos > c.pos)
            AND EXISTS (SELECT 1 FROM s b WHERE b.deviceId = v.deviceId AND b.eventId = 'addCart' AND b.pos < c.pos
                        AND EXISTS (SELECT 1 FROM s a WHERE a.deviceId = v.deviceId AND a.eventId = 'productView' AND a.pos < b.pos))) AS d4
  FROM devices v)
SELECT deviceId,
       (d1)::INTEGER AS step_1, (d2)::INTEGER AS step_2, (d3)::INTEGER AS step_3, (d4)::INTEGER AS step_4
FROM d
