-- Records of each partition up to its first missing offset, with the greatest file so far.
WITH records AS (SELECT DISTINCT * FROM mirrored_readings),
placed AS (
    SELECT *,
        row_number() OVER log - 1 AS place,
        max(landed_file) OVER log AS released_file
    FROM records
    WINDOW log AS (PARTITION BY topic, partition ORDER BY "offset")
)
SELECT key, value, topic, partition, "offset", timestamp, landed_file, released_file
FROM placed
WHERE "offset" = place
