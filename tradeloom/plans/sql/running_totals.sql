-- Running count, quantity, notional and mean notional per symbol in trade order.
SELECT symbol, trade_id, trade_time, price,
       count(*) OVER w AS trade_count,
       sum(quantity) OVER w AS total_quantity,
       sum(dollar) OVER w AS total_notional,
       sum(dollar) OVER w / count(*) OVER w AS mean_notional
FROM trades
WINDOW w AS (PARTITION BY symbol ORDER BY trade_time, trade_id, price ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
