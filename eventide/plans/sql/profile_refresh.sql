WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, (epoch_ms(timeStamp) + INTERVAL 8 HOUR)::DATE AS day,
                   properties['category_id'] AS category, try_cast(properties['amount'] AS DECIMAL(18, 2)) AS amount FROM device_events),
liked AS (SELECT deviceId, category, row_number() OVER (PARTITION BY deviceId ORDER BY count(*) DESC, category) AS place
          FROM ev WHERE category IS NOT NULL GROUP BY deviceId, category),
tag AS (
  SELECT deviceId, 'active_days' AS k, count(DISTINCT day)::VARCHAR AS v FROM ev GROUP BY deviceId
  UNION ALL SELECT deviceId, 'last_seen', strftime(max(day), '%Y-%m-%d') FROM ev GROUP BY deviceId
  UNION ALL SELECT deviceId, 'orders', count(*) FILTER (eventId = 'payOrder')::VARCHAR FROM ev GROUP BY deviceId
  UNION ALL SELECT deviceId, 'spend', coalesce(sum(amount) FILTER (eventId = 'payOrder'), 0)::DECIMAL(38, 2)::VARCHAR FROM ev GROUP BY deviceId
  UNION ALL SELECT deviceId, 'fav_category', category FROM liked WHERE place = 1),
old AS (SELECT deviceId, unnest(map_entries(tags)) AS e FROM device_profiles),
every_tag AS (
  SELECT * FROM tag
  UNION ALL SELECT deviceId, e.key, e.value FROM old o WHERE NOT EXISTS (SELECT 1 FROM tag t WHERE t.deviceId = o.deviceId AND t.k = o.e.key))
SELECT deviceId, coalesce((SELECT map(list(k), list(v)) FROM every_tag t WHERE t.deviceId = d.deviceId), MAP {}) AS tags
FROM (SELECT deviceId FROM device_events UNION SELECT deviceId FROM device_profiles) d
