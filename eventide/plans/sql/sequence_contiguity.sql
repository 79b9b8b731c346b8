WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos FROM device_events),
r AS (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timeStamp, recordId) AS k FROM ev)
SELECT a.deviceId, a.recordId AS first_recordId, c.recordId AS last_recordId, a.timeStamp AS first_ts, c.timeStamp AS last_ts
FROM r a JOIN r b ON b.deviceId = a.deviceId AND b.k = a.k + 1
         JOIN r c ON c.deviceId = a.deviceId AND c.k = a.k + 2
WHERE a.eventId = 'productView' AND b.eventId = 'addCart' AND c.eventId = 'submitOrder'
