-- The first record of each partition that its job can't use, and how many records lie before it and from it on.
WITH records AS (
    SELECT DISTINCT topic, partition, "offset" FROM text_lines
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM colour_votes
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM bank_transactions
    UNION ALL SELECT DISTINCT topic, partition, "offset" FROM number_readings
), unusable AS (
    SELECT topic, partition, "offset", 'null_value' AS reason FROM text_lines WHERE value IS NULL
    UNION ALL SELECT topic, r.partition, r."offset", reason
    FROM <<colour_vote_rejects>> r, (SELECT DISTINCT topic FROM colour_votes)
    UNION ALL SELECT topic, r.partition, r."offset", reason
    FROM <<transaction_rejects>> r, (SELECT DISTINCT topic FROM bank_transactions)
    WHERE reason NOT IN ('null_key', 'null_value')
    UNION ALL SELECT topic, r.partition, r."offset", reason
    FROM <<reading_rejects>> r, (SELECT DISTINCT topic FROM number_readings)
), halts AS (
    SELECT topic, partition, min("offset") AS halt_offset, arg_min(reason, "offset") AS reason FROM unusable GROUP BY ALL
)
SELECT topic, partition, halt_offset, reason,
       count(*) FILTER (halt_offset IS NULL OR "offset" < halt_offset) AS processed,
       count(*) FILTER ("offset" >= halt_offset) AS blocked
FROM records LEFT JOIN halts USING (topic, partition)
GROUP BY ALL
