WITH 
js AS (
  SELECT lineNo, receivedAt, line::JSON AS v FROM alert_rule_feed
  WHERE starts_with(line, '{') AND json_valid(line) AND json_type(line::JSON) = 'OBJECT'),
jr AS (
  SELECT lineNo, receivedAt,
    CASE WHEN json_type(v, '$.ruleId') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.ruleId')::INTEGER END AS ruleId,
    json_extract_string(v, '$.ruleState') AS ruleState,
    CASE WHEN json_type(v, '$.groupingKeyNames') = 'ARRAY' THEN json_extract_string(v, '$.groupingKeyNames[*]') ELSE []::VARCHAR[] END AS groupingKeyNames,
    CASE WHEN json_type(v, '$.unique') = 'ARRAY' THEN json_extract_string(v, '$.unique[*]') ELSE []::VARCHAR[] END AS "unique",
    json_extract_string(v, '$.aggregateFieldName') AS aggregateFieldName,
    json_extract_string(v, '$.aggregatorFunctionType') AS aggregatorFunctionType,
    json_extract_string(v, '$.limitOperatorType') AS limitOperatorType,
    try_cast(json_extract_string(v, '$.limit') AS DECIMAL(22, 6)) AS "limit",
    CASE WHEN json_type(v, '$.windowMinutes') IN ('UBIGINT', 'BIGINT') THEN json_extract(v, '$.windowMinutes')::INTEGER END AS windowMinutes,
    json_extract_string(v, '$.controlType') AS controlType
  FROM js),
tx AS (
  SELECT lineNo, receivedAt, list_transform(string_split(regexp_replace(line, '[()]', '', 'g'), ','), lambda x: trim(x)) AS t
  FROM alert_rule_feed WHERE NOT starts_with(line, '{')),
tr AS (
  SELECT lineNo, receivedAt, try_cast(t[1] AS INTEGER) AS ruleId, upper(t[2]) AS ruleState,
    CASE WHEN t[3] = '' THEN []::VARCHAR[] ELSE string_split(t[3], '&') END AS groupingKeyNames,
    CASE WHEN t[4] = '' THEN []::VARCHAR[] ELSE string_split(t[4], '&') END AS "unique",
    t[5] AS aggregateFieldName, upper(t[6]) AS aggregatorFunctionType,
    CASE t[7] WHEN '=' THEN 'EQUAL' WHEN '!=' THEN 'NOT_EQUAL' WHEN '>=' THEN 'GREATER_EQUAL' WHEN '<=' THEN 'LESS_EQUAL'
              WHEN '>' THEN 'GREATER' WHEN '<' THEN 'LESS' END AS limitOperatorType,
    try_cast(t[8] AS DECIMAL(22, 6)) AS "limit", try_cast(t[9] AS INTEGER) AS windowMinutes, NULL::VARCHAR AS controlType
  FROM tx WHERE len(t) = 9),
allr AS (SELECT * FROM jr UNION ALL SELECT * FROM tr),
loaded AS (
  SELECT lineNo, receivedAt, ruleId, ruleState, groupingKeyNames, "unique", aggregateFieldName, aggregatorFunctionType,
         limitOperatorType, "limit", windowMinutes, NULL::VARCHAR AS controlType FROM allr
  WHERE controlType IS NULL AND ruleId IS NOT NULL AND ruleState IN ('ACTIVE', 'PAUSE', 'DELETE')
    AND (ruleState = 'DELETE' OR aggregatorFunctionType IN ('SUM', 'AVG', 'MIN', 'MAX')
      AND limitOperatorType IN ('EQUAL', 'NOT_EQUAL', 'GREATER_EQUAL', 'LESS_EQUAL', 'GREATER', 'LESS')
      AND "limit" IS NOT NULL AND windowMinutes IS NOT NULL)
    AND list_bool_and(list_transform(list_append(groupingKeyNames, CASE WHEN ruleState = 'DELETE' THEN coalesce(aggregateFieldName, 'eventTime') ELSE aggregateFieldName END), lambda f: list_contains(['transactionId', 'eventTime', 'payeeId', 'beneficiaryId', 'paymentAmount', 'paymentType', 'ingestionTimestamp', 'COUNT_FLINK', 'COUNT_WITH_RESET_FLINK'], f)))
  UNION ALL
  SELECT lineNo, receivedAt, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, controlType FROM allr
  WHERE controlType IN ('EXPORT_RULES_CURRENT', 'CLEAR_STATE_ALL', 'CLEAR_STATE_ALL_STOP', 'DELETE_RULES_ALL')),
timeline AS (
  SELECT v.ruleId, v.ruleState, v.groupingKeyNames, v."unique", v.aggregateFieldName, v.aggregatorFunctionType,
         v.limitOperatorType, v."limit", v.windowMinutes, v.receivedAt AS valid_from,
         (SELECT min(x.receivedAt) FROM loaded x
          WHERE (x.receivedAt, x.lineNo) > (v.receivedAt, v.lineNo)
            AND (x.ruleId = v.ruleId OR x.controlType = 'DELETE_RULES_ALL')) AS valid_to
  FROM loaded v WHERE v.ruleState IN ('ACTIVE', 'PAUSE')),
pay AS (SELECT DISTINCT ON (transactionId) * FROM payments)
SELECT t.ruleId, p.transactionId,
  '{' || array_to_string(list_transform(t.groupingKeyNames, lambda n: n || '=' || coalesce(CASE n
      WHEN 'transactionId' THEN p.transactionId::VARCHAR WHEN 'eventTime' THEN p.eventTime::VARCHAR
      WHEN 'payeeId' THEN p.payeeId::VARCHAR WHEN 'beneficiaryId' THEN p.beneficiaryId::VARCHAR
      WHEN 'paymentAmount' THEN p.paymentAmount::VARCHAR WHEN 'paymentType' THEN p.paymentType
      WHEN 'ingestionTimestamp' THEN p.ingestionTimestamp::VARCHAR END, 'null')), ';') || '}' AS key
FROM pay p JOIN timeline t
  ON epoch_ms(t.valid_from) <= p.eventTime AND (t.valid_to IS NULL OR p.eventTime < epoch_ms(t.valid_to))
