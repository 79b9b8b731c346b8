WITH ev AS (SELECT DISTINCT recordId, deviceId, eventId, timeStamp, (timeStamp, recordId) AS pos, properties['page_id'] AS page_id FROM device_events),
device AS (SELECT deviceId FROM device_events UNION SELECT deviceId FROM device_profiles),
n AS (SELECT deviceId, count(*) FILTER (eventId = 'payOrder' AND timeStamp >= 1741564800000) AS paid,
             count(*) FILTER (eventId = 'addCart') AS carts, count(*) FILTER (eventId = 'liveReward') AS rewards,
             count(*) FILTER (eventId = 'liveEnter') AS enters, count(*) FILTER (eventId = 'pageView' AND page_id = 'live_hall') AS halls
      FROM ev GROUP BY deviceId),
search AS (SELECT deviceId, min(pos) AS pos FROM ev WHERE eventId = 'search' GROUP BY deviceId),
click AS (SELECT deviceId, min(ev.pos) AS pos FROM ev JOIN search USING (deviceId) WHERE eventId = 'productClick' AND ev.pos > search.pos GROUP BY deviceId),
done AS (SELECT DISTINCT deviceId FROM ev JOIN click USING (deviceId) WHERE eventId = 'addCart' AND ev.pos > click.pos),
x AS (SELECT d.deviceId, p.tags, n.* EXCLUDE (deviceId), done.deviceId IS NOT NULL AS done
      FROM device d LEFT JOIN device_profiles p USING (deviceId) LEFT JOIN n USING (deviceId) LEFT JOIN done USING (deviceId))
SELECT 'win_back' AS campaign, deviceId FROM x WHERE coalesce(tags['buyer_type'] = 'dormant', false) AND coalesce(paid, 0) = 0
UNION SELECT 'cart_fans', deviceId FROM x WHERE carts BETWEEN 3 AND 10 OR done
UNION SELECT 'live_guests', deviceId FROM x
WHERE NOT coalesce(tags['city_tier'] = '1', false) AND (rewards >= 2 OR (enters >= 1 AND halls >= 1))
