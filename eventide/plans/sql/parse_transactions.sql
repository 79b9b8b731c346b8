WITH rec AS (SELECT DISTINCT topic, kafkaPartition, kafkaOffset, value FROM access_records WHERE topic = 'txn-events'),
j AS (
  SELECT value,
    CASE WHEN value IS NOT NULL AND starts_with(value, '{') AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
         THEN value::JSON END AS v,
    CASE WHEN value IS NOT NULL AND NOT starts_with(value, '{') AND len(string_split(value, ',')) = 7
         THEN string_split(value, ',') END AS c
  FROM rec),
typed AS (
  SELECT
    CASE WHEN v IS NOT NULL THEN (CASE WHEN json_type(v, '$.transactionId') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.transactionId')::BIGINT END)
         WHEN c IS NOT NULL AND regexp_full_match(c[1], '-?[0-9]+') THEN try_cast(c[1] AS BIGINT) END AS transactionId,
    CASE WHEN v IS NOT NULL THEN (CASE WHEN json_type(v, '$.eventTime') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.eventTime')::BIGINT END)
         WHEN c IS NOT NULL AND regexp_full_match(c[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN epoch_ms(try_strptime(c[2], '%Y-%m-%d %H:%M:%S')) END AS eventTime,
    CASE WHEN v IS NOT NULL THEN (CASE WHEN json_type(v, '$.payeeId') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.payeeId')::BIGINT END)
         WHEN c IS NOT NULL AND regexp_full_match(c[3], '-?[0-9]+') THEN try_cast(c[3] AS BIGINT) END AS payeeId,
    CASE WHEN v IS NOT NULL THEN (CASE WHEN json_type(v, '$.beneficiaryId') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.beneficiaryId')::BIGINT END)
         WHEN c IS NOT NULL AND regexp_full_match(c[4], '-?[0-9]+') THEN try_cast(c[4] AS BIGINT) END AS beneficiaryId,
    CASE WHEN v IS NOT NULL THEN (CASE WHEN json_type(v, '$.paymentAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                       THEN try_cast(json_extract_string(v, '$.paymentAmount') AS DECIMAL(18, 2)) END)
         WHEN c IS NOT NULL AND regexp_full_match(c[6], '-?[0-9]+(\.[0-9]+)?') THEN try_cast(c[6] AS DECIMAL(18, 2)) END AS paymentAmount,
    CASE WHEN v IS NOT NULL THEN (CASE WHEN json_type(v, '$.paymentType') = 'VARCHAR' THEN json_extract_string(v, '$.paymentType') END)
         WHEN c IS NOT NULL THEN c[5] END AS paymentType
  FROM j)
SELECT * FROM typed
WHERE transactionId IS NOT NULL AND eventTime IS NOT NULL AND payeeId IS NOT NULL AND beneficiaryId IS NOT NULL
  AND paymentAmount IS NOT NULL AND paymentType IN ('CSH', 'CRD')
