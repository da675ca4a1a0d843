-- The store's table restored from its changelog; tombstones delete.
WITH latest AS (
    SELECT key, value, partition, "offset", "timestamp" FROM store_changelog WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1
)
SELECT key, value, partition, "offset", "timestamp" FROM latest WHERE value IS NOT NULL
