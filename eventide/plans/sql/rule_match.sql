WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos FROM device_events),
t AS (SELECT * FROM ev WHERE eventId = 'payOrder')
SELECT 'cart_then_pay' AS rule_name, t.deviceId, t.recordId, t.timeStamp
FROM t JOIN device_profiles p ON p.deviceId = t.deviceId
WHERE p.tags['member_level'] = 'gold'
  AND (SELECT count(*) FROM ev e WHERE e.deviceId = t.deviceId AND e.eventId = 'productView'
         AND e.timeStamp >= epoch_ms(TIMESTAMP '2025-03-03 00:00:00') AND e.pos <= t.pos) >= 5
  AND EXISTS (SELECT 1 FROM ev a, ev s
              WHERE a.deviceId = t.deviceId AND s.deviceId = t.deviceId
                AND a.eventId = 'addCart' AND s.eventId = 'submitOrder'
                AND a.timeStamp >= epoch_ms(TIMESTAMP '2025-03-03 00:00:00')
                AND s.timeStamp >= epoch_ms(TIMESTAMP '2025-03-03 00:00:00')
                AND a.pos < s.pos AND s.pos <= t.pos)
