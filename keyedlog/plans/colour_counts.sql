-- Clean votes per colour, every vote counted.
WITH records AS (
    SELECT DISTINCT value, partition, "offset" FROM colour_votes
), staged AS (
    SELECT value, partition, "offset",
           CASE WHEN value IS NULL THEN 'invalid'
                WHEN NOT contains(value, ',') THEN 'no_comma'
                WHEN NOT regexp_matches(value, ',[^,]') THEN 'invalid'
                ELSE 'parsed' END AS stage
    FROM records
), votes AS (
    SELECT *,
           CASE WHEN stage = 'parsed' THEN lower(replace(string_split(value, ',')[1], 'İ', 'i' || chr(775))) END AS "user",
           CASE WHEN stage = 'parsed' THEN lower(replace(string_split(value, ',')[2], 'İ', 'i' || chr(775))) END AS colour
    FROM staged
), clean AS (
    SELECT * FROM votes WHERE stage = 'parsed' AND colour IN ('green', 'blue', 'red')
)
SELECT colour, count(*)::BIGINT AS count FROM clean GROUP BY colour
