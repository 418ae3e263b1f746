-- Per landing hour: trades, late trades (over 420 s), max and mean delay in whole seconds.
WITH d AS (
    SELECT date_trunc('hour', landed_at) AS landed_hour,
           CAST(floor((epoch_ms(landed_at) - epoch_ms(trade_time)) / 1000.0) AS BIGINT) AS delay_s
    FROM trades
)
SELECT landed_hour, count(*) AS trades, count(*) FILTER (WHERE delay_s > 420) AS late_trades,
       max(delay_s) AS max_delay_s, avg(delay_s) AS mean_delay_s
FROM d GROUP BY landed_hour
