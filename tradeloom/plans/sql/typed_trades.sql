-- The typed trades view itself.
SELECT * FROM trades
