-- Each key's latest changelog record, tombstones kept.
SELECT key, value, partition, "offset", "timestamp" FROM store_changelog WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1
