"""OHLC candles and the operators built on them.

A candle is one aggregate per (symbol, bucket): high and low are max and min
price; open and close come from ``min_by``/``max_by`` over a struct that orders
trades by (trade_time, trade_id) and breaks remaining ties by the highest price.
Writing it as a grouped aggregate (instead of a window plus DISTINCT) lets Spark
combine map-side before the shuffle, so a hot symbol is reduced in every task
before its rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.timecols import truncate

CANDLE_MODES = ("documented", "as_written")
CANDLE_COLUMNS = ["symbol", "time", "open", "high", "low", "close"]


def candle_aggregates(mode: str = "documented", price: str = "price") -> list[Column]:
    """open, high, low, close as aggregate expressions.

    ``documented``: open is the first trade by (trade_time, trade_id), close the
    last. ``as_written``: the swapped form, where open is the lowest id among
    the latest trades of the bucket and close the highest id among the earliest.
    """
    p = F.col(price)
    t = F.col("trade_time")
    i = F.col("trade_id")
    if mode == "documented":
        open_ = F.min_by(p, F.struct(t, i, -p))
        close = F.max_by(p, F.struct(t, i, p))
    elif mode == "as_written":
        open_ = F.max_by(p, F.struct(t, -i, p))
        close = F.min_by(p, F.struct(t, -i, -p))
    else:
        raise ValueError(f"mode must be one of {CANDLE_MODES}, got {mode!r}")
    return [open_.alias("open"), F.max(p).alias("high"), F.min(p).alias("low"), close.alias("close")]


def candles(trades: DataFrame, unit: str = "minute", mode: str = "documented", extra: list[Column] | None = None) -> DataFrame:
    """One candle per symbol and bucket that holds a trade.

    ``extra`` adds more aggregates over the same buckets (for example volume),
    so candles and volume share one shuffle instead of being joined.
    """
    aggs = candle_aggregates(mode) + list(extra or [])
    return trades.withColumn("time", truncate(F.col("trade_time"), unit)).groupBy("symbol", "time").agg(*aggs)


def volume_aggregates() -> list[Column]:
    """Summed quantity and the plain (unweighted) mean price of the bucket."""
    return [F.sum("quantity").alias("volume"), F.avg("price").alias("volumeprice")]


def candle_direction(candles_df: DataFrame) -> DataFrame:
    """Body ``close - open`` and its sign as ``up``, ``down`` or ``flat``."""
    body = F.col("close") - F.col("open")
    return candles_df.select(
        "symbol",
        "time",
        "open",
        "close",
        body.alias("body"),
        F.when(body > 0, "up").when(body < 0, "down").when(body == 0, "flat").alias("direction"),
    )


def candle_minima(candles_df: DataFrame) -> DataFrame:
    """Group candles by all five candle columns and add min(open) and min(close)."""
    return candles_df.groupBy("symbol", "time", "open", "high", "low", "close").agg(
        F.min("open").alias("min_open"), F.min("close").alias("min_close")
    )


def candles_between(candles_df: DataFrame, symbol: str, start, end) -> DataFrame:
    """Candles of one symbol (exact match) with start <= time <= end."""
    from tradeloom.functions.timecols import as_timestamp

    return candles_df.where(
        (F.col("symbol") == F.lit(symbol)) & F.col("time").between(as_timestamp(start), as_timestamp(end))
    ).select(*CANDLE_COLUMNS)


def newest_per_symbol(df: DataFrame, n: int, order: str = "time", by: str = "symbol") -> DataFrame:
    """Keep the ``n`` rows with the latest ``order`` value per ``by`` key.

    ``order`` must be unique within a key (candle buckets are), so the cut is
    deterministic. Runs after aggregation, where a key holds few rows.
    """
    w = Window.partitionBy(by).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def latest_candles(candles_df: DataFrame, n: int = 11520) -> DataFrame:
    """Newest ``n`` candles per symbol, numbered oldest first as ``seq`` (1..count)."""
    newest = newest_per_symbol(candles_df, n)
    w = Window.partitionBy("symbol").orderBy("time")
    return newest.select(
        "symbol",
        F.row_number().over(w).cast("int").alias("seq"),
        "time",
        "open",
        "high",
        "low",
        "close",
    )


def normalize_candles(candles_df: DataFrame, norm: float | Column = 7800.0) -> DataFrame:
    """Divide the four prices by ``norm`` (a number or a column, non-zero)."""
    n = norm if isinstance(norm, Column) else F.lit(float(norm))
    return candles_df.select(
        *[c for c in candles_df.columns if c not in ("open", "high", "low", "close")],
        *[(F.col(c) / n).alias(c) for c in ("open", "high", "low", "close")],
    )


def chunk_sequences(latest: DataFrame, seq_len: int = 5) -> DataFrame:
    """Cut each symbol's numbered candles into consecutive runs of ``seq_len``.

    The run number is ``(seq - 1) div seq_len``, so no window is needed; the
    last run may be shorter. Each run holds at most ``seq_len`` candles.
    """
    if seq_len < 1:
        raise ValueError("seq_len must be positive")
    candle = F.struct("seq", "time", "open", "high", "low", "close")
    runs = (
        latest.withColumn("chunk_no", ((F.col("seq") - 1) / F.lit(seq_len)).cast("int"))
        .groupBy("symbol", "chunk_no")
        .agg(F.array_sort(F.collect_list(candle)).alias("_c"))
    )
    return runs.select(
        "symbol",
        "chunk_no",
        F.size("_c").cast("int").alias("size"),
        F.transform(
            "_c",
            lambda c: F.struct(
                c["time"].alias("time"),
                c["open"].alias("open"),
                c["high"].alias("high"),
                c["low"].alias("low"),
                c["close"].alias("close"),
            ),
        ).alias("candles"),
    )


def candle_gaps(minute_candles: DataFrame) -> DataFrame:
    """Runs of minutes without a candle between a symbol's first and last one.

    ``silent_minutes`` counts those in which no symbol has a candle. Active
    minutes are numbered by day, so that a gap's count of them is the
    difference between the numbers of the candles around it.
    """
    own = minute_candles.select("symbol", "time")
    active = own.select("time").distinct().withColumn("day", truncate(F.col("time"), "day"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    before = active.groupBy("day").count().select("day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("day").orderBy("time"))
    numbered = active.withColumn("within", within).join(before, "day").select("time", (F.col("before") + F.col("within")).alias("number"))
    following = Window.partitionBy("symbol").orderBy("time")
    gaps = (
        own.join(numbered, "time")
        .select("symbol", "time", "number", F.lead("time").over(following).alias("next"), F.lead("number").over(following).alias("next_number"))
        .withColumn("minutes", F.timestamp_diff("MINUTE", F.col("time"), F.col("next")) - 1)
        .where("minutes > 0")
    )
    return gaps.select(
        "symbol",
        F.timestamp_add("MINUTE", F.lit(1), F.col("time")).alias("gap_start"),
        F.timestamp_add("MINUTE", F.lit(-1), F.col("next")).alias("gap_end"),
        "minutes",
        (F.col("minutes") - (F.col("next_number") - F.col("number") - 1)).alias("silent_minutes"),
    )
