"""Exchange-trade analytics on Spark.

The library turns landed feed records into typed trades, derives OHLC candles,
volume reports and live running totals for any number of symbols, and runs a
registry of LSTM forecasting jobs (training, forecasting, scoring) as grouped
Spark jobs. Every operator takes and returns DataFrames; writers take explicit
output paths.
"""

__version__ = "0.1.0"
