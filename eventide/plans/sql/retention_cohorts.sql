WITH ev AS (SELECT DISTINCT recordId, deviceId, timeStamp, releaseChannel,
                   (epoch_ms(timeStamp) + INTERVAL 8 HOUR)::DATE AS day FROM device_events),
won AS (SELECT e.deviceId, e.day AS first_date, e.releaseChannel AS channel FROM ev e
        WHERE NOT EXISTS (SELECT 1 FROM ev x WHERE x.deviceId = e.deviceId AND (x.timeStamp, x.recordId) < (e.timeStamp, e.recordId))),
cohort AS (SELECT first_date, channel, count(*) AS cohort_size FROM won GROUP BY ALL),
back AS (SELECT w.first_date, w.channel, (e.day - w.first_date)::INT AS days_later, count(DISTINCT e.deviceId) AS returned
         FROM won w JOIN ev e USING (deviceId) GROUP BY ALL)
SELECT b.*, c.cohort_size, b.returned / c.cohort_size AS rate
FROM back b JOIN cohort c ON c.first_date = b.first_date AND c.channel IS NOT DISTINCT FROM b.channel
