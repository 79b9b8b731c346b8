WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp FROM device_events
            WHERE timeStamp BETWEEN epoch_ms(TIMESTAMP '2025-03-10 00:00:00')
                                AND epoch_ms(TIMESTAMP '2025-03-12 18:30:00'))
SELECT deviceId, CASE eventId WHEN 'productView' THEN 'c1' ELSE 'c2' END AS condition, count(*)::BIGINT AS n
FROM ev WHERE eventId IN ('productView', 'addCart')
GROUP BY ALL
