"""Named views for ad hoc SQL over the trade and registry tables.

``register_views`` exposes typed trades, candles and the registry under fixed
names; queries then bind values as named parameters instead of pasting text
into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import jobs as J
from tradeloom.operators.candles import candles
from tradeloom.plans.trade_reports import trades
from tradeloom.sources.tables import read_table

VIEW_NAMES = (
    "trades",
    "minute_candles",
    "hourly_candles",
    "train_ops",
    "job_options",
    "models",
    "guesses",
    "job_completions",
)

# Example parameterised query: one symbol's minute candles in a time range.
CANDLE_RANGE_SQL = (
    "SELECT symbol, time, open, high, low, close FROM minute_candles "
    "WHERE symbol = :symbol AND time BETWEEN :start AND :end"
)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Create (or replace) the temporary views; returns their names."""
    t = trades(spark, root)
    views = {
        "trades": t,
        "minute_candles": candles(t, "minute"),
        "hourly_candles": candles(t, "hour"),
        "train_ops": read_table(spark, root, "train_ops"),
        "job_options": J.parse_job_options(read_table(spark, root, "train_ops")),
        "models": read_table(spark, root, "models"),
        "guesses": read_table(spark, root, "guesses"),
        "job_completions": read_table(spark, root, "job_completions"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def candles_in_range(
    spark: SparkSession, root: str, symbol: str = "ORBUSDT", start: str = "2026-02-10 12:00:00", end: str = "2026-02-10 13:00:00"
) -> DataFrame:
    """Register the views, then run the candle-range query with bound parameters."""
    import datetime as dt

    register_views(spark, root)
    return spark.sql(
        CANDLE_RANGE_SQL,
        args={"symbol": symbol, "start": dt.datetime.fromisoformat(start), "end": dt.datetime.fromisoformat(end)},
    )
