-- Every symbol with its first and last trade time, trade count and price range.
SELECT symbol, min(trade_time) AS first_trade, max(trade_time) AS last_trade, count(*) AS trades,
       min(price) AS min_price, max(price) AS max_price
FROM trades GROUP BY symbol
