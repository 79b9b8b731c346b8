WITH ev AS (SELECT DISTINCT recordId, latitude, longitude FROM device_events),
rep AS (SELECT DISTINCT ON (latitude, longitude) latitude, longitude, status,
               CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS b FROM geocode_replies),
ok AS (SELECT latitude, longitude, b FROM rep
       WHERE status = 200 AND json_type(b, '$.regeocode.addressComponent') = 'OBJECT')
SELECT ev.recordId, ev.latitude, ev.longitude,
  CASE WHEN json_type(ok.b, '$.regeocode.addressComponent.country') = 'VARCHAR' THEN json_extract_string(ok.b, '$.regeocode.addressComponent.country') END AS country,
  CASE WHEN json_type(ok.b, '$.regeocode.addressComponent.province') = 'VARCHAR' THEN json_extract_string(ok.b, '$.regeocode.addressComponent.province') END AS province,
  CASE WHEN json_type(ok.b, '$.regeocode.addressComponent.city') = 'VARCHAR' THEN json_extract_string(ok.b, '$.regeocode.addressComponent.city') END AS city,
  CASE WHEN json_type(ok.b, '$.regeocode.addressComponent.district') = 'VARCHAR' THEN json_extract_string(ok.b, '$.regeocode.addressComponent.district') END AS district
FROM ev LEFT JOIN ok ON ok.latitude = ev.latitude AND ok.longitude = ev.longitude
