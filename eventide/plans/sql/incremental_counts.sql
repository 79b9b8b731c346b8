WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId FROM device_events)
SELECT deviceId, CASE eventId WHEN 'productView' THEN 'c1' ELSE 'c2' END AS condition, count(*)::BIGINT AS n
FROM ev WHERE eventId IN ('productView', 'addCart')
GROUP BY ALL
