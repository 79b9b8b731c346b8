SELECT *, CAST(make_timestamp((timeStamp + 28800000) * 1000) AS DATE) AS date
FROM device_events QUALIFY row_number() OVER (PARTITION BY recordId) = 1
