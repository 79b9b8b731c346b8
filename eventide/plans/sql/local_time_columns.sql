SELECT DISTINCT recordId, timeStamp, CAST(make_timestamp((timeStamp + 28800000) * 1000) AS DATE) AS date,
       hour(make_timestamp((timeStamp + 28800000) * 1000))::INTEGER AS hour
FROM device_events
