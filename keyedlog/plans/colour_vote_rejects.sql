-- Votes that cannot be split into a user and a colour.
WITH records AS (SELECT DISTINCT value, partition, "offset" FROM colour_votes)
SELECT value, partition, "offset",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'no_colour_field' END AS reason
FROM records
WHERE value IS NULL OR (contains(value, ',') AND NOT regexp_matches(value, ',[^,]'))
