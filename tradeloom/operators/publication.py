"""Versions of candles, as they could be known at the time.

A minute is published once its trades should have landed. Trades that land
later correct it, and each correction is a version of its own, so that
decisions can be replayed on what was known when they were taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.timecols import truncate
from tradeloom.operators.candle_states import candle_states, merged_states, prices

LAG_MINUTES = 7  # from the end of a minute until its trades have normally landed


def publication_states(trades: DataFrame, lag_minutes: int = LAG_MINUTES) -> DataFrame:
    """Candle states of symbol-minutes by the time at which their trades can first be published."""
    due = F.timestamp_add("MINUTE", F.lit(1 + lag_minutes), truncate(F.col("trade_time"), "minute"))
    return candle_states(trades.withColumn("published_at", F.greatest("landed_at", due)), "published_at")


def candle_versions(states: DataFrame) -> DataFrame:
    """``(symbol, time, version, published_at, open, high, low, close)`` from ``publication_states``, in any number of parts.

    Later states that leave all four prices as they are give no version.
    """
    merged = states.groupBy("symbol", "time", "published_at").agg(*merged_states())
    minute = Window.partitionBy("symbol", "time").orderBy("published_at")
    known = minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = merged.select(
        "symbol",
        "time",
        "published_at",
        F.struct(F.min("first").over(known).alias("first"), F.max("last").over(known).alias("last"), F.max("high").over(known).alias("high"), F.min("low").over(known).alias("low")).alias("state"),
    )
    priced = so_far.select("symbol", "time", "published_at", F.struct(*prices("state")).alias("candle"))
    changed = priced.withColumn("_before", F.lag("candle").over(minute)).where(F.col("_before").isNull() | (F.col("_before") != F.col("candle")))
    return changed.select("symbol", "time", F.row_number().over(minute).alias("version"), "published_at", "candle.*")
