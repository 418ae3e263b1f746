-- Body and direction of each minute candle.
WITH c AS (
    SELECT symbol, date_trunc('minute', trade_time) AS time,
           arg_min(price, (trade_time, trade_id, -price)) AS open,
           arg_max(price, (trade_time, trade_id, price)) AS close
    FROM trades GROUP BY ALL
)
SELECT symbol, time, open, close, close - open AS body,
       CASE WHEN close - open > 0 THEN 'up' WHEN close - open < 0 THEN 'down' ELSE 'flat' END AS direction
FROM c
