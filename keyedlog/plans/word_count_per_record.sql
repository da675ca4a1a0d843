-- One running count per lower-cased token in (partition, offset, pos) order.
WITH records AS (
    SELECT DISTINCT value, partition, "offset" FROM text_lines WHERE value IS NOT NULL
), lowered AS (
    SELECT partition, "offset", lower(replace(value, 'İ', 'i' || chr(775))) AS t FROM records
), tokens AS (
    SELECT partition, "offset", CASE WHEN t = '' OR regexp_matches(t, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                   THEN list_prepend('', regexp_extract_all(t, '[A-Za-z0-9_]+'))
                   ELSE regexp_extract_all(t, '[A-Za-z0-9_]+') END AS toks FROM lowered
), flat AS (
    SELECT partition, "offset", unnest(toks) AS word, unnest(generate_series(0, len(toks) - 1))::INTEGER AS pos
    FROM tokens
)
SELECT word, partition, "offset", pos,
       count(*) OVER (PARTITION BY word ORDER BY partition, "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM flat
