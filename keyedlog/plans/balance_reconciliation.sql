-- Accounts whose stored balance differs from the transactions below ledger-app's positions.
WITH latest AS (
    SELECT key, value FROM store_changelog WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) = 1
), docs AS (
    SELECT key, value::JSON AS doc FROM latest
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
), stored AS (
    SELECT key, (doc->>'$.count')::BIGINT AS stored_count, (doc->>'$.balance')::BIGINT AS stored_balance FROM docs
    WHERE json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.balance') IN ('BIGINT', 'UBIGINT')
      AND json_type(doc, '$.time') = 'VARCHAR'
      AND regexp_matches(doc->>'$.time', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
      AND try_cast(doc->>'$.time' AS TIMESTAMPTZ) IS NOT NULL
), positions AS (
    SELECT partition, committed_offset AS position FROM consumer_offsets
    WHERE group_id = 'ledger-app' AND topic IN (SELECT topic FROM bank_transactions)
    QUALIFY row_number() OVER (PARTITION BY partition ORDER BY commit_time DESC, committed_offset DESC) = 1
), recomputed AS (
    SELECT key, count(*) AS recomputed_count, sum(amount)::BIGINT AS recomputed_balance
    FROM <<parse_transactions>> JOIN positions USING (partition)
    WHERE "offset" < position
    GROUP BY key
)
SELECT key, stored_count, stored_balance, recomputed_count, recomputed_balance
FROM stored FULL JOIN recomputed USING (key)
WHERE stored_count IS DISTINCT FROM recomputed_count OR stored_balance IS DISTINCT FROM recomputed_balance
