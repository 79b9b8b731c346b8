SELECT DISTINCT recordId, deviceId, timeStamp
FROM device_events
WHERE eventId = 'productView'
  AND properties['category_id'] = 'c07'
  AND timeStamp BETWEEN epoch_ms(TIMESTAMP '2025-03-05 00:00:00')
                    AND epoch_ms(TIMESTAMP '2025-03-09 23:59:59.999')
