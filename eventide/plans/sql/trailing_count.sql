WITH pay AS (SELECT DISTINCT ON (transactionId) * FROM payments)
SELECT t.payeeId, t.beneficiaryId, t.transactionId, t.eventTime,
  (SELECT count(*) FROM pay x WHERE x.payeeId = t.payeeId AND x.beneficiaryId = t.beneficiaryId
     AND x.eventTime >= t.eventTime - 600000
     AND (x.eventTime, x.transactionId) <= (t.eventTime, t.transactionId))::BIGINT AS n
FROM pay t
