-- Per symbol and trade date: candle, volume, notional, trade count and maker share.
SELECT symbol, trade_date,
       arg_min(price, (trade_time, trade_id, -price)) AS open,
       max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id, price)) AS close,
       sum(quantity) AS volume, sum(dollar) AS notional, count(*) AS trades,
       avg(CAST(market_maker AS DOUBLE)) AS maker_share
FROM trades GROUP BY symbol, trade_date
