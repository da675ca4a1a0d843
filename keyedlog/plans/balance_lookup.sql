-- Balances of the default requested accounts, all null when unknown.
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
), totals AS (
    SELECT key, count(*)::BIGINT AS count, sum(amount)::BIGINT AS balance, max(ms) AS last_ms FROM usable GROUP BY key
), texts AS (
    SELECT key, count, balance, replace(strftime(make_timestamp(greatest(last_ms, 0) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') AS "time" FROM totals
), balances AS (
    SELECT key, count, balance, "time", '{"count":' || count || ',"balance":' || balance || ',"time":"' || "time" || '"}' AS value FROM texts
), requested(key) AS (
    VALUES ('acct-00-hq0001'), ('acct-00-000000'), ('ACCT-00-HQ0001'), (''), ('acct-99-999999')
)
SELECT requested.key, count, balance, "time", value FROM requested LEFT JOIN balances USING (key)
