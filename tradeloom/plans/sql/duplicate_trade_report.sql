-- Trades delivered more than once.
SELECT symbol, trade_id, count(*) AS copies, count(DISTINCT file_name) AS files, count(DISTINCT price) AS distinct_prices
FROM trades GROUP BY symbol, trade_id HAVING count(*) > 1
