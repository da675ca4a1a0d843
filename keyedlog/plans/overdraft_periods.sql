-- Runs of transactions after which an account is below 0.
WITH log AS (SELECT DISTINCT partition, "offset", timestamp FROM bank_transactions),
running AS (SELECT key, partition, "offset", timestamp, balance FROM <<bank_balance_per_record>> JOIN log USING (partition, "offset")),
placed AS (
    SELECT *, row_number() OVER account AS place, lead(timestamp) OVER account AS next_time
    FROM running WINDOW account AS (PARTITION BY key ORDER BY partition, "offset")
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY key ORDER BY place) AS run FROM placed WHERE balance < 0
)
SELECT key, arg_min(partition, place) AS partition, arg_min("offset", place) AS "offset", arg_min(timestamp, place) AS since,
       CASE WHEN max(place) < (SELECT max(p.place) FROM placed p WHERE p.key = runs.key) THEN arg_max(next_time, place) END AS until,
       count(*) AS transactions, min(balance) AS lowest
FROM runs GROUP BY key, run
