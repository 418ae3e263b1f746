-- Hourly candles grouped by all five columns with min(open) and min(close).
WITH c AS (
    SELECT symbol, date_trunc('hour', trade_time) AS time,
           arg_min(price, (trade_time, trade_id, -price)) AS open,
           max(price) AS high, min(price) AS low,
           arg_max(price, (trade_time, trade_id, price)) AS close
    FROM trades GROUP BY ALL
)
SELECT symbol, time, open, high, low, close, min(open) AS min_open, min(close) AS min_close
FROM c GROUP BY symbol, time, open, high, low, close
