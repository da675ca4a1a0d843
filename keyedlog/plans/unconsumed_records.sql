-- Records ledger-app reads on restart: at or past its positions, in topics it commits for.
WITH positions AS (
    SELECT group_id, topic, partition, committed_offset, commit_time FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY commit_time DESC, committed_offset DESC) = 1
), logs AS (
    SELECT key, topic, partition, "offset", "timestamp" FROM text_lines
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM colour_votes
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM bank_transactions
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM number_readings
    UNION ALL SELECT key, topic, partition, "offset", "timestamp" FROM store_changelog
), mine AS (
    SELECT topic, partition, committed_offset AS position FROM positions WHERE group_id = 'ledger-app'
)
SELECT DISTINCT l.topic, l.partition, l."offset", l.key, l."timestamp"
FROM logs l LEFT JOIN mine m ON l.topic = m.topic AND l.partition = m.partition
WHERE l.topic IN (SELECT topic FROM mine) AND l."offset" >= coalesce(m.position, 0)
