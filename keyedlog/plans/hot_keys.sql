-- Per topic, the five keys with the most distinct records, ties kept, with their share.
WITH logs AS (
    SELECT topic, partition, "offset", key FROM text_lines
    UNION ALL SELECT topic, partition, "offset", key FROM colour_votes
    UNION ALL SELECT topic, partition, "offset", key FROM bank_transactions
    UNION ALL SELECT topic, partition, "offset", key FROM number_readings
    UNION ALL SELECT topic, partition, "offset", key FROM store_changelog
), records AS (
    SELECT DISTINCT topic, partition, "offset", key FROM logs
), counts AS (
    SELECT topic, key, count(*) AS records FROM records GROUP BY topic, key
), ranked AS (
    SELECT topic, key, records, records / sum(records) OVER (PARTITION BY topic) AS share,
           rank() OVER (PARTITION BY topic ORDER BY records DESC)::BIGINT AS rank
    FROM counts
)
SELECT topic, key, records, share, rank FROM ranked WHERE rank <= 5
