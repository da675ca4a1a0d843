-- Unusable readings with the first reason that applies.
WITH records AS (SELECT DISTINCT key, value, partition, "offset" FROM number_readings)
SELECT key, partition, "offset", octet_length(value)::INTEGER AS value_length,
       CASE WHEN key IS NULL THEN 'null_key' WHEN value IS NULL THEN 'null_value' ELSE 'bad_length' END AS reason
FROM records
WHERE key IS NULL OR value IS NULL OR octet_length(value) <> 8
