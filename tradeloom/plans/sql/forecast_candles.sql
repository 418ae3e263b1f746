-- One minute-stamped candle per forecast step, for forecasts whose model exists.
SELECT g.guess_id, g.model_id, g.symbol, CAST(s.step - 1 AS INTEGER) AS step,
       date_trunc('minute', make_timestamp(s.o.t * 1000)) AS time,
       s.o.open AS open, s.o.high AS high, s.o.low AS low, s.o.close AS close
FROM guesses g
JOIN (SELECT DISTINCT model_id FROM models) m USING (model_id),
LATERAL (SELECT unnest(g.output) AS o, unnest(generate_series(1, len(g.output))) AS step) s
