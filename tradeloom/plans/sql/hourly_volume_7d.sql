-- Per symbol-hour summed quantity and plain mean price over the last seven days, newest 168.
WITH v AS (
    SELECT symbol, date_trunc('hour', trade_time) AS time, sum(quantity) AS volume, avg(price) AS volumeprice
    FROM trades WHERE trade_time >= TIMESTAMP '2026-02-04 00:00:00' GROUP BY ALL
)
SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC) <= 168
