-- Up/down tick against the previous trade's price rounded to two places (0 before the first).
WITH p AS (
    SELECT symbol, trade_id, trade_time, price,
           round(coalesce(lag(price) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id, price), 0), 2) AS prev_price
    FROM trades
)
SELECT symbol, trade_id, trade_time, price, prev_price, CASE WHEN prev_price > price THEN 'down' ELSE 'up' END AS direction FROM p
