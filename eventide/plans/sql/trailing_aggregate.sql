WITH pay AS (SELECT DISTINCT ON (transactionId) * FROM payments)
SELECT t.payeeId, t.transactionId, t.eventTime,
  (SELECT sum(x.paymentAmount) FROM pay x WHERE x.payeeId = t.payeeId AND x.eventTime >= t.eventTime - 3600000
     AND (x.eventTime, x.transactionId) <= (t.eventTime, t.transactionId)) AS sum,
  (SELECT round(avg(x.paymentAmount), 6) FROM pay x WHERE x.payeeId = t.payeeId AND x.eventTime >= t.eventTime - 3600000
     AND (x.eventTime, x.transactionId) <= (t.eventTime, t.transactionId)) AS avg,
  (SELECT min(x.paymentAmount) FROM pay x WHERE x.payeeId = t.payeeId AND x.eventTime >= t.eventTime - 3600000
     AND (x.eventTime, x.transactionId) <= (t.eventTime, t.transactionId)) AS min,
  (SELECT max(x.paymentAmount) FROM pay x WHERE x.payeeId = t.payeeId AND x.eventTime >= t.eventTime - 3600000
     AND (x.eventTime, x.transactionId) <= (t.eventTime, t.transactionId)) AS max
FROM pay t
