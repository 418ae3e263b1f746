-- Forecasts that cannot be drawn or scored.
WITH v AS (
    SELECT g.guess_id,
           g.output IS NULL OR len(g.output) = 0 AS no_output,
           m.model_id IS NULL AS no_model,
           CAST(coalesce(len(list_filter(g.output, lambda s: s.open IS NULL OR s.high IS NULL OR s.low IS NULL
                 OR s.close IS NULL OR s.t IS NULL OR s.high < s.low)), 0) AS INTEGER) AS bad_steps,
           coalesce(len(g.output), 0) <> 10 AS wrong_length
    FROM guesses g LEFT JOIN (SELECT DISTINCT model_id FROM models) m USING (model_id)
)
SELECT * FROM v WHERE no_output OR no_model OR bad_steps > 0 OR wrong_length
