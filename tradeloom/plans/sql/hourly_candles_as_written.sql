-- Hourly candles, swapped form.
SELECT symbol, date_trunc('hour', trade_time) AS time,
       arg_max(price, (trade_time, -trade_id, price)) AS open,
       max(price) AS high, min(price) AS low,
       arg_min(price, (trade_time, -trade_id, -price)) AS close
FROM trades GROUP BY ALL
