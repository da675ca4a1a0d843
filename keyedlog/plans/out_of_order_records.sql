-- Readings behind the greatest earlier timestamp of their partition.
WITH records AS (
    SELECT DISTINCT partition, "offset", key, "timestamp" FROM number_readings
), scanned AS (
    SELECT *, max("timestamp") OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM records
)
SELECT partition, "offset", key, "timestamp", stream_time,
       (epoch_us(stream_time) - epoch_us("timestamp")) // 1000 AS lag_ms
FROM scanned WHERE "timestamp" < stream_time
