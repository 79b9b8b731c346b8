WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp FROM device_events),
devices AS (SELECT DISTINCT deviceId FROM ev),
c AS (
  SELECT d.deviceId,
         (SELECT count(*) FROM ev e WHERE e.deviceId = d.deviceId AND e.eventId = 'productView'
            AND e.timeStamp >= epoch_ms(TIMESTAMP '2025-03-03 00:00:00'))::BIGINT AS n_view,
         (SELECT count(*) FROM ev e WHERE e.deviceId = d.deviceId AND e.eventId = 'addCart'
            AND e.timeStamp >= epoch_ms(TIMESTAMP '2025-03-03 00:00:00'))::BIGINT AS n_cart
  FROM devices d)
SELECT deviceId, n_view, n_cart, (n_view >= 5 AND n_cart >= 2) AS ok FROM c
