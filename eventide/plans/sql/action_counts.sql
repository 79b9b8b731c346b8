WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, properties['page_id'] AS page_id FROM device_events),
devices AS (SELECT DISTINCT deviceId FROM ev),
conds(condition) AS (VALUES ('c1'), ('c2'), ('c3'), ('c4'))
SELECT d.deviceId, c.condition,
       (SELECT count(*) FROM ev e
        WHERE e.deviceId = d.deviceId
          AND CASE c.condition
                WHEN 'c1' THEN e.eventId = 'productView'
                WHEN 'c2' THEN e.eventId = 'addCart'
                WHEN 'c3' THEN e.eventId = 'search'
                ELSE e.eventId = 'pageView' AND coalesce(e.page_id = 'home', false)
              END)::BIGINT AS n
FROM devices d CROSS JOIN conds c
