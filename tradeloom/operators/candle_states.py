"""Candles in parts: states of some of a bucket's trades that merge into the candle of all.

A state keeps the order keys of its first and last trade beside their prices,
so states of any files, batches or smaller buckets can be merged in any order.
Stored states take in new trades without reading the earlier ones again, and
minutes roll up to hours and days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.timecols import truncate

# How each part of a state is merged with that of another state.
_MERGED: dict[str, object] = {"first": F.min, "last": F.max, "high": F.max, "low": F.min, "volume": F.sum, "price_sum": F.sum, "trades": F.sum}


def candle_states(trades: DataFrame, *more: str, unit: str = "minute") -> DataFrame:
    """One state for each symbol and bucket, and each value of the columns ``more``.

    Among trades equal in time and id, the highest price counts, as in ``candles``.
    """
    order = [F.col("trade_time"), F.col("trade_id")]
    return trades.groupBy("symbol", truncate(F.col("trade_time"), unit).alias("time"), *more).agg(
        F.min(F.struct(*order, (-F.col("price")).alias("minus_price"))).alias("first"),
        F.max(F.struct(*order, "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("quantity").alias("volume"),
        F.sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("trades"),
    )


def merged_states() -> list[Column]:
    """The aggregates that merge states."""
    return [merge(name).alias(name) for name, merge in _MERGED.items()]


def merge_states(states: DataFrame, unit: str = "minute") -> DataFrame:
    """One state for each symbol and bucket of ``unit``, which may be wider than the states' own."""
    return states.groupBy("symbol", truncate(F.col("time"), unit).alias("time")).agg(*merged_states())


def prices(of: str = "") -> list[Column]:
    """open, high, low and close of a state's columns, or of the state in column ``of``."""
    at = f"{of}." if of else ""
    return [(-F.col(f"{at}first.minus_price")).alias("open"), F.col(f"{at}high").alias("high"), F.col(f"{at}low").alias("low"), F.col(f"{at}last.price").alias("close")]


def state_candles(states: DataFrame) -> DataFrame:
    """Candles of merged states, with volume, mean price and number of trades."""
    return states.select("symbol", "time", *prices(), "volume", (F.col("price_sum") / F.col("trades")).alias("volumeprice"), "trades")
