-- Latest commit per group, topic and partition.
WITH positions AS (
    SELECT group_id, topic, partition, committed_offset, commit_time FROM consumer_offsets
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY commit_time DESC, committed_offset DESC) = 1
)
SELECT group_id, topic, partition, committed_offset, commit_time FROM positions
