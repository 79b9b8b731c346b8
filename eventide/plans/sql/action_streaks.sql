WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos FROM device_events),
r AS (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timeStamp, recordId) AS k FROM ev),
s AS (  -- a run starts at a click whose previous event is not a click
  SELECT a.* FROM r a LEFT JOIN r p ON p.deviceId = a.deviceId AND p.k = a.k - 1
  WHERE a.eventId = 'productClick' AND (p.eventId IS NULL OR p.eventId <> 'productClick')),
runs AS (
  SELECT s.deviceId, s.recordId AS start_recordId, s.timeStamp AS start_ts, s.k AS k0,
    (SELECT min(x.k) FROM r x WHERE x.deviceId = s.deviceId AND x.k > s.k AND x.eventId <> 'productClick') AS k_stop
  FROM s)
SELECT runs.deviceId, start_recordId, e.recordId AS end_recordId, start_ts, e.timeStamp AS end_ts,
       (e.k - k0 + 1)::BIGINT AS length
FROM runs JOIN r e ON e.deviceId = runs.deviceId
  AND e.k = coalesce(k_stop - 1, (SELECT max(k) FROM r m WHERE m.deviceId = runs.deviceId))
WHERE e.k - k0 + 1 >= 3
