WITH RECURSIVE 
ev AS (SELECT DISTINCT recordId, deviceId, latitude, longitude, timeStamp FROM device_events),
bis AS (
  SELECT recordId, latitude AS lat, longitude AS lon, 0 AS i, -90.0::DOUBLE AS la0, 90.0::DOUBLE AS la1,
         -180.0::DOUBLE AS lo0, 180.0::DOUBLE AS lo1, '' AS bits
  FROM ev WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  UNION ALL
  SELECT recordId, lat, lon, i + 1,
    CASE WHEN i % 2 = 1 AND lat >= (la0 + la1) / 2 THEN (la0 + la1) / 2 ELSE la0 END,
    CASE WHEN i % 2 = 1 AND lat < (la0 + la1) / 2 THEN (la0 + la1) / 2 ELSE la1 END,
    CASE WHEN i % 2 = 0 AND lon >= (lo0 + lo1) / 2 THEN (lo0 + lo1) / 2 ELSE lo0 END,
    CASE WHEN i % 2 = 0 AND lon < (lo0 + lo1) / 2 THEN (lo0 + lo1) / 2 ELSE lo1 END,
    bits || CASE WHEN i % 2 = 0 THEN (CASE WHEN lon >= (lo0 + lo1) / 2 THEN '1' ELSE '0' END)
                 ELSE (CASE WHEN lat >= (la0 + la1) / 2 THEN '1' ELSE '0' END) END
  FROM bis WHERE i < 30),
cells AS (
  SELECT recordId, list_reduce([substr('0123456789bcdefghjkmnpqrstuvwxyz',
           1 + 16 * substr(bits, 5 * k + 1, 1)::INTEGER + 8 * substr(bits, 5 * k + 2, 1)::INTEGER
             + 4 * substr(bits, 5 * k + 3, 1)::INTEGER + 2 * substr(bits, 5 * k + 4, 1)::INTEGER
             + substr(bits, 5 * k + 5, 1)::INTEGER, 1) FOR k IN range(6)],
           lambda a, b: a || b) AS geoHashCode
  FROM bis WHERE i = 30),
tagged AS (SELECT ev.*, cells.geoHashCode FROM ev LEFT JOIN cells USING (recordId)),
areas AS (SELECT geo_hash, province, city, district FROM geo_areas
          QUALIFY row_number() OVER (PARTITION BY geo_hash ORDER BY id DESC) = 1),
located AS (SELECT t.*, a.province, a.city, a.district FROM tagged t LEFT JOIN areas a ON a.geo_hash = t.geoHashCode)
SELECT recordId, geoHashCode, province, city, district FROM located
