WITH seen AS (
  SELECT DISTINCT deviceId, sessionId, properties['product_id'] AS p FROM device_events
  WHERE eventId = 'productView' AND properties['product_id'] IS NOT NULL AND sessionId IS NOT NULL AND deviceId IS NOT NULL),
pair AS (
  SELECT a.p AS product_id, b.p AS recommended_id, count(*) AS sessions
  FROM seen a JOIN seen b ON a.deviceId = b.deviceId AND a.sessionId = b.sessionId AND a.p <> b.p GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, recommended_id)::INT AS rank FROM pair),
known AS (SELECT DISTINCT deviceId, properties['product_id'] AS p FROM device_events
          WHERE eventId = 'productView' AND properties['product_id'] IS NOT NULL),
voted AS (SELECT k.deviceId, r.recommended_id AS product_id, count(*) AS votes, sum(r.sessions)::BIGINT AS sessions
          FROM known k JOIN ranked r ON r.product_id = k.p AND r.rank <= 10 GROUP BY ALL)
SELECT deviceId, row_number() OVER (PARTITION BY deviceId ORDER BY votes DESC, sessions DESC, product_id)::INT AS rank, product_id, votes, sessions
FROM voted v WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.deviceId = v.deviceId AND k.p = v.product_id)
QUALIFY rank <= 10
