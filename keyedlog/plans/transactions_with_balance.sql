-- Transactions with the latest stored state of their account at their time.
WITH changes AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM store_changelog WHERE key IS NOT NULL),
docs AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc FROM changes
), states AS (
    SELECT key, timestamp, arg_max(struct_pack(
        at := timestamp, n := (doc->>'$.count')::BIGINT, total := (doc->>'$.balance')::BIGINT,
        ok := coalesce(json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT') AND json_type(doc, '$.balance') IN ('BIGINT', 'UBIGINT')
            AND json_type(doc, '$.time') = 'VARCHAR'
            AND regexp_matches(doc->>'$.time', '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$')
            AND try_cast(doc->>'$.time' AS TIMESTAMPTZ) IS NOT NULL, false)
    ), (partition, "offset")) AS state
    FROM docs GROUP BY key, timestamp
)
SELECT t.key, t.partition, t."offset", t.timestamp, t.amount,
       CASE WHEN state.ok THEN state.at END AS stored_at,
       CASE WHEN state.ok THEN state.n END AS stored_count,
       CASE WHEN state.ok THEN state.total END AS stored_balance
FROM <<parse_transactions>> t ASOF LEFT JOIN states s ON t.key = s.key AND t.timestamp >= s.timestamp
