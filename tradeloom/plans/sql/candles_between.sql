-- Minute candles of ORBUSDT from 12:00 to 13:00 on 2026-02-10, both ends inclusive.
WITH c AS (
    SELECT symbol, date_trunc('minute', trade_time) AS time,
           arg_min(price, (trade_time, trade_id, -price)) AS open,
           max(price) AS high, min(price) AS low,
           arg_max(price, (trade_time, trade_id, price)) AS close
    FROM trades GROUP BY ALL
)
SELECT * FROM c WHERE symbol = 'ORBUSDT'
  AND time BETWEEN TIMESTAMP '2026-02-10 12:00:00' AND TIMESTAMP '2026-02-10 13:00:00'
