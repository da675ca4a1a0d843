-- The transaction log with landed copies dropped.
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM bank_transactions
