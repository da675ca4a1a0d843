-- Balances restored from the store changelog plus transactions past ledger-app's commits.
WITH records AS (
    SELECT DISTINCT key, value, topic, partition, "offset", "timestamp" FROM bank_transactions
), docs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc
    FROM records
), fields AS (
    SELECT *, json_extract(doc, '$.amount') AS a, json_extract(doc, '$.time') AS t, json_extract(doc, '$.name') AS n
    FROM docs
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
                THEN try_cast(t->>'$' AS TIMESTAMPTZ) END AS ts,
           CASE WHEN json_type(n) = 'VARCHAR' THEN n->>'$' END AS name
    FROM fields
), classified AS (
    SELECT *,
           floor(epoch_us(ts) / 1000)::BIGINT AS ms,
           CASE WHEN key IS NULL THEN 'null_key'
                WHEN value IS NULL THEN 'null_value'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN a IS NULL THEN 'missing_amount'
                WHEN t IS NULL THEN 'missing_time'
                WHEN ts IS NULL THEN 'bad_time' END AS reason
    FROM typed
), usable AS (
    SELECT * FROM classified WHERE reason IS NULL
), latest AS (
    SELECT key, value FROM (SELECT DISTINCT key, value, partition, "offset" FROM store_changelog)
    WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1
), restored_docs AS (
    SELECT key, value::JSON AS doc FROM latest
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), restored AS (
    SELECT key,
           CASE WHEN json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.count')::BIGINT END AS count,
           CASE WHEN json_type(doc, '$.balance') IN ('BIGINT', 'UBIGINT') THEN (doc->>'$.balance')::BIGINT END AS balance,
           CASE WHEN json_type(doc, '$.time') = 'VARCHAR'
                     AND regexp_matches(doc->>'$.time', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
                THEN floor(epoch_us(try_cast(doc->>'$.time' AS TIMESTAMPTZ)) / 1000)::BIGINT END AS last_ms
    FROM restored_docs
), restored_ok AS (
    SELECT * FROM restored WHERE count IS NOT NULL AND balance IS NOT NULL AND last_ms IS NOT NULL
), positions AS (
    SELECT topic, partition, committed_offset AS position FROM consumer_offsets
    WHERE group_id = 'ledger-app'
    QUALIFY row_number() OVER (PARTITION BY group_id, topic, partition ORDER BY commit_time DESC, committed_offset DESC) = 1
), new AS (
    SELECT u.key, count(*) AS n, sum(u.amount) AS s, max(u.ms) AS m
    FROM usable u LEFT JOIN positions p ON u.topic = p.topic AND u.partition = p.partition
    WHERE u."offset" >= coalesce(p.position, 0)
    GROUP BY u.key
), merged AS (
    SELECT coalesce(r.key, n.key) AS key,
           (coalesce(r.count, 0) + coalesce(n.n, 0))::BIGINT AS count,
           (coalesce(r.balance, 0) + coalesce(n.s, 0))::BIGINT AS balance,
           greatest(r.last_ms, n.m) AS last_ms
    FROM restored_ok r FULL OUTER JOIN new n ON r.key = n.key
), texts AS (
    SELECT key, count, balance, replace(strftime(make_timestamp(greatest(last_ms, 0) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS "time" FROM merged
)
SELECT key, count, balance, "time", '{"count":' || count || ',"balance":' || balance || ',"time":"' || "time" || '"}' AS value FROM texts
