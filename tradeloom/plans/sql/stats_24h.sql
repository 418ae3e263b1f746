-- Last-day statistics per symbol.
SELECT symbol, sum(quantity) AS volume, min(price) AS minprice, max(price) AS maxprice,
       sum(dollar) AS totalprice, count(*) AS trades
FROM trades WHERE trade_time >= TIMESTAMP '2026-02-10 00:00:00' GROUP BY symbol
