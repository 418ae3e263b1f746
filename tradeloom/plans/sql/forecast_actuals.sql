-- Actual minute candles inside each forecast's span.
WITH steps AS (
    SELECT g.guess_id, g.symbol, date_trunc('minute', make_timestamp(o.t * 1000)) AS time
    FROM guesses g JOIN (SELECT DISTINCT model_id FROM models) m USING (model_id), unnest(g.output) AS u(o)
), spans AS (
    SELECT guess_id, symbol, min(time) AS first_time, max(time) AS last_time FROM steps GROUP BY ALL
), c AS (
    SELECT symbol, date_trunc('minute', trade_time) AS time,
           arg_min(price, (trade_time, trade_id, -price)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (trade_time, trade_id, price)) AS close
    FROM trades GROUP BY ALL
)
SELECT s.guess_id, c.symbol, c.time, c.open, c.high, c.low, c.close
FROM spans s JOIN c ON c.symbol = s.symbol AND c.time BETWEEN s.first_time AND s.last_time
