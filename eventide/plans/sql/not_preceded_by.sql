WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos FROM device_events)
SELECT a.recordId, a.deviceId, a.timeStamp FROM ev a
WHERE a.eventId = 'payOrder'
  AND NOT EXISTS (SELECT 1 FROM ev b WHERE b.deviceId = a.deviceId AND b.eventId = 'addCart'
                  AND b.timeStamp BETWEEN a.timeStamp - 86400000 AND a.timeStamp AND b.pos < a.pos)
