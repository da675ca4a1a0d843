-- Record counts at each stage of the vote job.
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
SELECT 'read' AS stage, count(*)::BIGINT AS records FROM votes
UNION ALL SELECT 'invalid', count(*) FILTER (WHERE stage = 'invalid') FROM votes
UNION ALL SELECT 'no_comma', count(*) FILTER (WHERE stage = 'no_comma') FROM votes
UNION ALL SELECT 'parsed', count(*) FILTER (WHERE stage = 'parsed') FROM votes
UNION ALL SELECT 'clean', count(*) FROM clean
UNION ALL SELECT 'other_colour', count(*) FILTER (WHERE stage = 'parsed' AND colour NOT IN ('green', 'blue', 'red')) FROM votes
