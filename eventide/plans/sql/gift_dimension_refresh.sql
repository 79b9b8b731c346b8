WITH versions AS (SELECT DISTINCT id, name, points, deleted, updateTime, epoch_ms(updateTime) AS u FROM gift_versions
                  WHERE updateTime <= TIMESTAMPTZ '2025-03-10 00:00:00+00')
SELECT id, name, points, updateTime FROM (
  SELECT v.* FROM versions v
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY v.u DESC, v.points DESC, v.deleted DESC,
                                                     v.name DESC NULLS LAST) = 1)
WHERE deleted <> 1
