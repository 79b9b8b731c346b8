SELECT DISTINCT topic || '-' || kafkaPartition || '-' || kafkaOffset AS gid,
       topic, kafkaPartition, kafkaOffset, kafkaTimestamp, value AS line
FROM access_records
WHERE topic IN ('app-access', 'web-access', 'txn-events')
