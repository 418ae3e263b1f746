-- Latest run state per job and symbol from distinct completion rows.
WITH d AS (SELECT DISTINCT * FROM job_completions)
SELECT job_id, symbol, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
       arg_min(status, (epoch_us(started) * -1, ended IS NULL, -epoch_us(ended), status)) AS status,
       max(started) AS last_started,
       arg_min(ended, (epoch_us(started) * -1, ended IS NULL, -epoch_us(ended), status)) AS last_ended
FROM d GROUP BY job_id, symbol
