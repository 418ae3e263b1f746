-- Forecast close against the actual minute close: matched steps, MAE, RMSE, MAPE.
WITH steps AS (
    SELECT g.guess_id, g.symbol, date_trunc('minute', make_timestamp(o.t * 1000)) AS time, o.close AS close
    FROM guesses g JOIN (SELECT DISTINCT model_id FROM models) m USING (model_id), unnest(g.output) AS u(o)
), actual AS (
    SELECT symbol, date_trunc('minute', trade_time) AS time, arg_max(price, (trade_time, trade_id, price)) AS a_close
    FROM trades GROUP BY ALL
), j AS (
    SELECT s.*, a.a_close, CASE WHEN a.a_close IS NOT NULL AND s.close IS NOT NULL THEN s.close - a.a_close END AS diff
    FROM steps s LEFT JOIN actual a USING (symbol, time)
)
SELECT guess_id, symbol, count(*) AS steps, count(diff) AS matched, avg(abs(diff)) AS mae,
       sqrt(avg(diff * diff)) AS rmse, avg(CASE WHEN a_close <> 0 THEN abs(diff) / abs(a_close) END) AS mape
FROM j GROUP BY guess_id, symbol
