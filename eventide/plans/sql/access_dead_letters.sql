WITH 
rec AS (
  SELECT DISTINCT ON (topic, kafkaPartition, kafkaOffset) *
  FROM access_records WHERE topic IN ('app-access', 'web-access')),
parsed AS (
  SELECT topic, kafkaPartition, kafkaOffset, kafkaTimestamp, value,
         topic || '-' || kafkaPartition || '-' || kafkaOffset AS gid,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS v
  FROM rec),
typed AS (
  SELECT topic, kafkaPartition, kafkaOffset, kafkaTimestamp, value, gid,
         CASE WHEN json_type(v, '$.id') = 'VARCHAR' THEN json_extract_string(v, '$.id') END AS id,
         CASE WHEN json_type(v, '$.deviceId') = 'VARCHAR' THEN json_extract_string(v, '$.deviceId') END AS deviceId,
         CASE WHEN json_type(v, '$.eventId') = 'VARCHAR' THEN json_extract_string(v, '$.eventId') END AS eventId,
         CASE WHEN json_type(v, '$.sessionId') = 'VARCHAR' THEN json_extract_string(v, '$.sessionId') END AS sessionId,
         CASE WHEN json_type(v, '$.carrier') = 'VARCHAR' THEN json_extract_string(v, '$.carrier') END AS carrier,
         CASE WHEN json_type(v, '$.deviceType') = 'VARCHAR' THEN json_extract_string(v, '$.deviceType') END AS deviceType,
         CASE WHEN json_type(v, '$.netType') = 'VARCHAR' THEN json_extract_string(v, '$.netType') END AS netType,
         CASE WHEN json_type(v, '$.osName') = 'VARCHAR' THEN json_extract_string(v, '$.osName') END AS osName,
         CASE WHEN json_type(v, '$.osVersion') = 'VARCHAR' THEN json_extract_string(v, '$.osVersion') END AS osVersion,
         CASE WHEN json_type(v, '$.releaseChannel') = 'VARCHAR' THEN json_extract_string(v, '$.releaseChannel') END AS releaseChannel,
         CASE WHEN json_type(v, '$.resolution') = 'VARCHAR' THEN json_extract_string(v, '$.resolution') END AS resolution,
         CASE WHEN json_type(v, '$.roomId') = 'VARCHAR' THEN json_extract_string(v, '$.roomId') END AS roomId,
         CASE WHEN json_type(v, '$.isNew') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.isNew')::INTEGER END AS isNew,
         CASE WHEN json_type(v, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(v, '$.latitude')::DOUBLE END AS latitude,
         CASE WHEN json_type(v, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(v, '$.longitude')::DOUBLE END AS longitude,
         CASE WHEN json_type(v, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(v, '$.timestamp') AS BIGINT)
              WHEN json_type(v, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.timestamp'), '[0-9]+')
              THEN try_cast(json_extract_string(v, '$.timestamp') AS BIGINT) END AS timestamp,
         CASE WHEN json_type(v, '$.properties') = 'OBJECT'
              THEN json_transform(json_extract(v, '$.properties'), '"MAP(VARCHAR, VARCHAR)"') END AS properties,
         v IS NOT NULL AS is_object
  FROM parsed),
acc AS (
  SELECT * FROM typed
  WHERE is_object AND length(deviceId) > 0 AND length(eventId) > 0 AND timestamp IS NOT NULL)
SELECT topic, kafkaPartition, kafkaOffset, value FROM typed
WHERE gid NOT IN (SELECT gid FROM acc)
