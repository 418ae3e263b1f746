-- Per trade date, the ten symbols with the largest notional.
WITH s AS (SELECT trade_date, symbol, sum(dollar) AS notional, count(*) AS trades FROM trades GROUP BY ALL)
SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY notional DESC NULLS LAST, symbol) AS INTEGER) AS rank,
       symbol, notional, trades
FROM s QUALIFY rank <= 10
