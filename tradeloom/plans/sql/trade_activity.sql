-- Trades per symbol and second, and per symbol and hour.
SELECT 'second' AS unit, symbol, date_trunc('second', trade_time) AS time, count(*) AS trades FROM trades GROUP BY ALL
UNION ALL
SELECT 'hour' AS unit, symbol, date_trunc('hour', trade_time) AS time, count(*) AS trades FROM trades GROUP BY ALL
