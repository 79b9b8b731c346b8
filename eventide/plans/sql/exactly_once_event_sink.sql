SELECT * FROM device_events
