-- Iteration and error of every training log line.
WITH l AS (
    SELECT model_id, unnest(log_lines) AS line, unnest(generate_series(1, len(log_lines))) AS line_no
    FROM models WHERE log_lines IS NOT NULL AND len(log_lines) > 0
), parts AS (
    SELECT model_id, line_no,
           CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS head,
           CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) END AS tail
    FROM l
)
SELECT model_id, CAST(line_no AS INTEGER) AS line_no,
       TRY_CAST(CASE WHEN strpos(head, ':') > 0 THEN trim(substr(head, strpos(head, ':') + 1)) END AS INTEGER) AS iter,
       TRY_CAST(CASE WHEN strpos(tail, ':') > 0 THEN trim(substr(tail, strpos(tail, ':') + 1)) END AS DOUBLE) AS err
FROM parts
