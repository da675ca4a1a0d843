-- Transactions that repeat an earlier record of their partition: key, value and timestamp are equal.
WITH records AS (
    SELECT DISTINCT key, value, partition, "offset", "timestamp" FROM bank_transactions
), numbered AS (
    SELECT *, min("offset") OVER (PARTITION BY partition, key, value, "timestamp") AS first_offset FROM records
)
SELECT key, partition, "offset", "timestamp", first_offset FROM numbered WHERE "offset" > first_offset
