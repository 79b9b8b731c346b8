SELECT * FROM device_events QUALIFY row_number() OVER (PARTITION BY recordId) = 1
