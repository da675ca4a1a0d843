-- Keys whose maximum rose since the last 10-second tick, from whole snapshots by brute force:
-- every tick joined with every earlier usable reading of its partition.
WITH records AS (
    SELECT DISTINCT key, value, partition, "offset", "timestamp" FROM number_readings
), usable AS (
    SELECT key, CASE WHEN octet_length(value) = 8 THEN
                (CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
                      THEN ('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616
                      ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END)::BIGINT END AS value, partition, "offset", "timestamp"
    FROM records WHERE key IS NOT NULL AND octet_length(value) = 8
), bucketed AS (
    SELECT *, floor(floor(epoch_us("timestamp") / 1000) / 10000)::BIGINT AS bucket FROM usable
), ticks AS (
    SELECT partition, "offset" AS tick_offset, "timestamp" AS tick_time FROM bucketed
    QUALIFY bucket > coalesce(max(bucket) OVER (PARTITION BY partition ORDER BY "offset"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
), seen AS (
    SELECT t.partition, t.tick_offset, t.tick_time, b.key, b.value
    FROM ticks t JOIN bucketed b ON b.partition = t.partition AND b."offset" <= t.tick_offset
    UNION ALL
    SELECT t.partition, t.tick_offset, t.tick_time, s.key, s.value FROM ticks t, initial_maxima s
), stored AS (
    SELECT partition, tick_offset, tick_time, key, max(value) AS value
    FROM seen GROUP BY partition, tick_offset, tick_time, key
), compared AS (
    SELECT s.*, coalesce(lag(s.value) OVER (PARTITION BY s.partition, s.key ORDER BY s.tick_offset), i.value) AS earlier
    FROM stored s LEFT JOIN (SELECT key, max(value) AS value FROM initial_maxima GROUP BY key) i ON i.key = s.key
)
SELECT partition, tick_offset, tick_time, key, value FROM compared WHERE earlier IS NULL OR value > earlier
