-- Readings of a key without a gap above six hours.
WITH marked AS (
    SELECT key, timestamp, value,
           CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY key ORDER BY timestamp) <= INTERVAL 6 HOURS THEN 0 ELSE 1 END AS opens
    FROM <<decode_readings>>
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY key ORDER BY timestamp, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT key, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS readings, max(value) AS value
FROM numbered GROUP BY key, session
