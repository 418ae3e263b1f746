-- Earliest and latest forecast minute and step count per forecast.
WITH steps AS (
    SELECT g.guess_id, g.symbol, date_trunc('minute', make_timestamp(o.t * 1000)) AS time
    FROM guesses g JOIN (SELECT DISTINCT model_id FROM models) m USING (model_id), unnest(g.output) AS u(o)
)
SELECT guess_id, symbol, min(time) AS first_time, max(time) AS last_time, count(*) AS steps FROM steps GROUP BY guess_id, symbol
