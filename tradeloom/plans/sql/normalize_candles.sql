-- Minute candles divided by the default norm of 7800.
SELECT symbol, date_trunc('minute', trade_time) AS time,
       arg_min(price, (trade_time, trade_id, -price)) / 7800.0 AS open,
       max(price) / 7800.0 AS high, min(price) / 7800.0 AS low,
       arg_max(price, (trade_time, trade_id, price)) / 7800.0 AS close
FROM trades GROUP BY ALL
