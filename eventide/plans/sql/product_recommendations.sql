WITH seen AS (
  SELECT DISTINCT deviceId, sessionId, properties['product_id'] AS p FROM device_events
  WHERE eventId = 'productView' AND properties['product_id'] IS NOT NULL AND sessionId IS NOT NULL AND deviceId IS NOT NULL),
pair AS (
  SELECT a.p AS product_id, b.p AS recommended_id, count(*) AS sessions
  FROM seen a JOIN seen b ON a.deviceId = b.deviceId AND a.sessionId = b.sessionId AND a.p <> b.p GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, recommended_id)::INT AS rank FROM pair)
SELECT product_id, rank, recommended_id, sessions, sessions / (SELECT count(*) FROM seen s WHERE s.p = product_id) AS share
FROM ranked WHERE rank <= 10
