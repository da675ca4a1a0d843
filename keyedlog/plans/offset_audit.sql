-- Per landed topic and partition: rows, records, offset range, gaps, repeats and time range.
WITH logs AS (
    SELECT key, topic, partition, "offset", "timestamp" FROM text_lines
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM colour_votes
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM bank_transactions
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM number_readings
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM store_changelog
), audit AS (
    SELECT topic, partition, count(*) AS rows, count(DISTINCT "offset") AS records,
           min("offset") AS min_offset, max("offset") AS max_offset,
           min("timestamp") AS min_time, max("timestamp") AS max_time
    FROM logs GROUP BY topic, partition
)
SELECT topic, partition, rows, records, min_offset, max_offset,
       max_offset - min_offset + 1 - records AS missing, rows - records AS repeated_rows, min_time, max_time
FROM audit
