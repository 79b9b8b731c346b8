WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp FROM device_events),
c AS (SELECT deviceId,
        count(*) FILTER (WHERE eventId = 'productView') AS v,
        count(*) FILTER (WHERE eventId = 'addCart') AS a,
        count(*) FILTER (WHERE eventId = 'search') AS s,
        count(*) FILTER (WHERE eventId = 'liveReward' AND timeStamp >= epoch_ms(TIMESTAMP '2025-03-10 00:00:00')) AS r
      FROM ev GROUP BY deviceId)
SELECT deviceId, ((v >= 3 AND a BETWEEN 1 AND 10) OR (NOT (s >= 1) AND r >= 2)) AS ok FROM c
