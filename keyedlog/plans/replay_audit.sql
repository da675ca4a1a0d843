-- Rewinds of consumer groups and the records that they read again.
WITH commits AS (SELECT DISTINCT group_id, topic, partition, commit_time, committed_offset FROM consumer_offsets),
moves AS (
    SELECT *, lag(committed_offset, 1, 0) OVER (PARTITION BY group_id, topic, partition ORDER BY commit_time, committed_offset) AS start
    FROM commits
), records AS (
    SELECT DISTINCT topic, partition, "offset" FROM text_lines
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM colour_votes
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM bank_transactions
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM number_readings
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM store_changelog
), reads AS (
    SELECT m.group_id, m.topic, m.partition, r."offset", count(*) AS times
    FROM moves m JOIN records r ON r.topic = m.topic AND r.partition = m.partition AND r."offset" >= m.start AND r."offset" < m.committed_offset
    GROUP BY ALL
), sums AS (
    SELECT group_id, topic, partition, count(*) AS consumed, count(*) FILTER (times > 1) AS replayed, sum(times - 1)::BIGINT AS extra_reads
    FROM reads GROUP BY ALL
), groups AS (SELECT group_id, topic, partition, count(*) FILTER (committed_offset < start) AS rewinds FROM moves GROUP BY ALL)
SELECT group_id, topic, partition, rewinds, coalesce(consumed, 0) AS consumed, coalesce(replayed, 0) AS replayed, coalesce(extra_reads, 0) AS extra_reads
FROM groups LEFT JOIN sums USING (group_id, topic, partition)
