-- Newest 168 hourly candles per symbol from trades at or after 2026-02-04 00:00.
WITH c AS (
    SELECT symbol, date_trunc('hour', trade_time) AS time,
           arg_min(price, (trade_time, trade_id, -price)) AS open,
           max(price) AS high, min(price) AS low,
           arg_max(price, (trade_time, trade_id, price)) AS close
    FROM trades WHERE trade_time >= TIMESTAMP '2026-02-04 00:00:00' GROUP BY ALL
)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC) <= 168
