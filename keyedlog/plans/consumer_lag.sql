-- Per committed group and partition: position, log end and lag.
WITH positions AS (
    SELECT group_id, topic, partition, committed_offset, commit_time FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY commit_time DESC, committed_offset DESC) = 1
), logs AS (
    SELECT key, topic, partition, "offset", "timestamp" FROM text_lines
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM colour_votes
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM bank_transactions
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM number_readings
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM store_changelog
), ends AS (
    SELECT topic, partition, max("offset") + 1 AS end_offset FROM logs GROUP BY topic, partition
)
SELECT p.group_id, p.topic, p.partition, p.committed_offset, e.end_offset, e.end_offset - p.committed_offset AS lag
FROM positions p LEFT JOIN ends e ON p.topic = e.topic AND p.partition = e.partition
