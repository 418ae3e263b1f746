-- Minute candles with trade time floored to whole seconds.
WITH f AS (SELECT symbol, trade_id, price, make_timestamp((trade_time_ms // 1000) * 1000000) AS trade_time FROM trades)
SELECT symbol, date_trunc('minute', trade_time) AS time,
       arg_min(price, (trade_time, trade_id, -price)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id, price)) AS close
FROM f GROUP BY ALL
