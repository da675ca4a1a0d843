-- Daily statements with transactions that arrived after their day.
WITH transactions AS (
    SELECT key, amount, ("time" AT TIME ZONE 'UTC')::DATE AS day, (timestamp AT TIME ZONE 'UTC')::DATE AS arrived FROM <<parse_transactions>>
), statements AS (SELECT DISTINCT key, day FROM transactions)
SELECT s.key, s.day, count(*) FILTER (t.arrived > s.day) AS late_records,
       coalesce(sum(t.amount) FILTER (t.arrived <= s.day), 0)::BIGINT AS issued_closing, sum(t.amount)::BIGINT AS closing
FROM statements s JOIN transactions t ON t.key = s.key AND t.day <= s.day
GROUP BY s.key, s.day
HAVING late_records > 0
