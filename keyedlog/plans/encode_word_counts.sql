-- Word counts as a keyed log with 8-byte big-endian values.
WITH records AS (
    SELECT DISTINCT value, partition, "offset" FROM text_lines WHERE value IS NOT NULL
), lowered AS (
    SELECT partition, "offset", lower(replace(value, 'İ', 'i' || chr(775))) AS t FROM records
), words AS (
    SELECT unnest(CASE WHEN t = '' OR regexp_matches(t, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                   THEN list_prepend('', regexp_extract_all(t, '[A-Za-z0-9_]+'))
                   ELSE regexp_extract_all(t, '[A-Za-z0-9_]+') END) AS word FROM lowered
), counts AS (
    SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word
)
SELECT word AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM counts
