WITH 
env AS (
  SELECT envelope, min(changeSeq) AS changeSeq FROM rule_changes GROUP BY envelope),
kept AS (
  SELECT changeSeq, envelope::JSON AS e FROM env
  WHERE json_valid(envelope) AND json_type(envelope::JSON) = 'OBJECT'
    AND json_extract_string(envelope, '$.table') = 'behaviour_rule'
    AND json_type(envelope::JSON, '$.isDdl') = 'BOOLEAN' AND NOT json_extract(envelope, '$.isDdl')::BOOLEAN
    AND json_type(envelope::JSON, '$.data') = 'ARRAY' AND json_array_length(envelope::JSON, '$.data') > 0),
rows_ AS (
  SELECT changeSeq, json_extract(e, '$.id')::BIGINT AS envelopeId, json_extract(e, '$.es')::BIGINT AS es,
         json_extract_string(e, '$.type') AS changeType, (r.i - 1)::INTEGER AS rowIndex,
         json_extract(e, '$.data[' || (r.i - 1) || ']') AS row
  FROM kept, range(1::BIGINT, (1 + json_array_length(e, '$.data'))::BIGINT) AS r(i)),
decoded AS (
  SELECT envelopeId, es, changeType, rowIndex,
    CASE WHEN regexp_full_match(json_extract_string(row, '$.id'), '[0-9]+') THEN try_cast(json_extract_string(row, '$.id') AS INTEGER) END AS id,
    json_extract_string(row, '$.rule_name') AS rule_name, json_extract_string(row, '$.rule_code') AS rule_code,
    json_extract_string(row, '$.rule_type') AS rule_type,
    CASE WHEN regexp_full_match(json_extract_string(row, '$.rule_status'), '[0-9]+') THEN try_cast(json_extract_string(row, '$.rule_status') AS INTEGER) END AS rule_status,
    json_extract_string(row, '$.rule_version') AS rule_version, changeSeq
  FROM rows_),
last AS (
  SELECT * FROM decoded
  WHERE changeType IN ('INSERT', 'UPDATE', 'DELETE') AND rule_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rule_name ORDER BY es DESC, changeSeq DESC, rowIndex DESC) = 1)
SELECT rule_name, id AS rule_id, rule_version, rule_code, make_timestamp(es * 1000) AS changed_at
FROM last
WHERE changeType IN ('INSERT', 'UPDATE') AND rule_status = 1
  AND json_valid(rule_code) AND json_type(rule_code::JSON) = 'OBJECT'
