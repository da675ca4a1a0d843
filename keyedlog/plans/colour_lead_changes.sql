-- Votes after which another colour leads than the last that led.
WITH votes AS (
    SELECT partition, "offset", timestamp, colour
    FROM <<colour_vote_log>> JOIN (SELECT DISTINCT partition, "offset", timestamp FROM colour_votes) USING (partition, "offset")
), counted AS (
    SELECT *, count(*) FILTER (colour = 'red') OVER t AS r, count(*) FILTER (colour = 'green') OVER t AS g, count(*) FILTER (colour = 'blue') OVER t AS b
    FROM votes WINDOW t AS (ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING)
), leaders AS (
    SELECT partition, "offset", timestamp, greatest(r, g, b) AS votes,
           CASE WHEN r > g AND r > b THEN 'red' WHEN g > r AND g > b THEN 'green' WHEN b > r AND b > g THEN 'blue' END AS leader
    FROM counted
), led AS (
    SELECT *, lag(leader) OVER (ORDER BY timestamp, partition, "offset") AS previous_colour FROM leaders WHERE leader IS NOT NULL
)
SELECT partition, "offset", timestamp, leader AS colour, previous_colour, votes FROM led WHERE leader IS DISTINCT FROM previous_colour
