-- Daily statements per account: opening balance, the day's transactions and closing balance.
WITH records AS (
    SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM bank_transactions
), docs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc
    FROM records
), fields AS (
    SELECT *, json_extract(doc, '$.amount') AS a, json_extract(doc, '$.time') AS t FROM docs
), typed AS (
    SELECT *,
           CASE json_type(a)
               WHEN 'BIGINT' THEN a::BIGINT
               WHEN 'UBIGINT' THEN a::BIGINT
               WHEN 'DOUBLE' THEN trunc(a::DOUBLE)::BIGINT
               WHEN 'VARCHAR' THEN coalesce(trunc(try_cast(a->>'$' AS DOUBLE))::BIGINT, 0)
               WHEN 'BOOLEAN' THEN CASE WHEN a::BOOLEAN THEN 1 ELSE 0 END
               ELSE 0 END AS amount,
           CASE WHEN json_type(t) = 'VARCHAR'
                     AND regexp_matches(t->>'$', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
                THEN try_cast(t->>'$' AS TIMESTAMPTZ) END AS ts
    FROM fields
), days AS (
    SELECT key, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, sum(amount)::BIGINT AS total
    FROM typed
    WHERE key IS NOT NULL AND a IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), running AS (
    SELECT *, sum(total) OVER (PARTITION BY key ORDER BY day)::BIGINT AS closing FROM days
)
SELECT key, day, closing - total AS opening, n AS count, total, closing FROM running
