-- Versions of each key's value with the time in which they stood.
WITH versions AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp, partition, "offset") AS valid_to
    FROM (SELECT DISTINCT key, value, partition, "offset", timestamp FROM store_changelog WHERE key IS NOT NULL)
)
SELECT key, value, partition, "offset", timestamp AS valid_from, valid_to
FROM versions
WHERE value IS NOT NULL AND valid_to IS DISTINCT FROM timestamp
