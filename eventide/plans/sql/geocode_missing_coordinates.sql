WITH ev AS (SELECT DISTINCT recordId, latitude, longitude FROM device_events
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT latitude, longitude, count(*)::BIGINT AS events FROM ev
WHERE NOT EXISTS (SELECT 1 FROM geocode_replies r WHERE r.latitude = ev.latitude AND r.longitude = ev.longitude)
GROUP BY ALL
