WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos,
                   try_cast(properties['amount'] AS DECIMAL(18, 2)) AS amount FROM device_events),
buy AS (SELECT * FROM ev WHERE eventId = 'payOrder')
SELECT b.recordId, b.deviceId, b.amount,
  (b.amount IS NOT NULL AND coalesce(b.amount > (SELECT max(x.amount) FROM buy x WHERE x.deviceId = b.deviceId AND x.pos < b.pos), true)) AS is_record,
  b.timeStamp - (SELECT max(p.timeStamp) FROM ev p WHERE p.deviceId = b.deviceId AND p.pos < b.pos) AS gap_ms
FROM buy b
