WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos FROM device_events)
SELECT a.recordId, a.deviceId, a.timeStamp FROM ev a
WHERE a.eventId = 'addCart' AND a.timeStamp + 3600000 <= epoch_ms(TIMESTAMP '2025-03-17 00:00:00')
  AND NOT EXISTS (SELECT 1 FROM ev b WHERE b.deviceId = a.deviceId AND b.eventId = 'submitOrder'
                  AND b.pos > a.pos AND b.timeStamp <= a.timeStamp + 3600000)
