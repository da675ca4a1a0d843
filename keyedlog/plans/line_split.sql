-- One row per case-kept word token of each non-null text record.
WITH records AS (
    SELECT DISTINCT key, value AS t, partition, "offset" FROM text_lines WHERE value IS NOT NULL
), tokens AS (
    SELECT key, partition, "offset", CASE WHEN t = '' OR regexp_matches(t, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                   THEN list_prepend('', regexp_extract_all(t, '[A-Za-z0-9_]+'))
                   ELSE regexp_extract_all(t, '[A-Za-z0-9_]+') END AS toks FROM records
)
SELECT key, unnest(toks) AS token, unnest(generate_series(0, len(toks) - 1))::INTEGER AS pos, partition, "offset"
FROM tokens
