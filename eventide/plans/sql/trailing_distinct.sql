WITH ev AS (SELECT DISTINCT recordId, deviceId, timeStamp, properties['product_id'] AS product_id FROM device_events
            WHERE eventId = 'productView' AND properties['product_id'] IS NOT NULL)
SELECT e.recordId, e.deviceId, e.timeStamp,
  (SELECT count(DISTINCT x.product_id) FROM ev x WHERE x.deviceId = e.deviceId
     AND x.timeStamp BETWEEN e.timeStamp - 600000 AND e.timeStamp)::BIGINT AS n_products
FROM ev e
