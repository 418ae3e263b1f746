-- Newest 11,520 minute candles per symbol, numbered oldest first.
WITH c AS (
    SELECT symbol, date_trunc('minute', trade_time) AS time,
           arg_min(price, (trade_time, trade_id, -price)) AS open,
           max(price) AS high, min(price) AS low,
           arg_max(price, (trade_time, trade_id, price)) AS close
    FROM trades GROUP BY ALL
), n AS (
    SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC) <= 11520
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY time) AS INTEGER) AS seq, time, open, high, low, close FROM n
