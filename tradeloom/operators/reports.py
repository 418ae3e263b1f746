"""Dashboard and audit reports over typed trades.

Every report is a grouped aggregate keyed by symbol (and a time bucket where
it has one), so partial aggregation runs before each shuffle and a hot symbol
never lands whole in one task. Per-symbol limits run after aggregation, where
a symbol holds at most a few thousand rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.rounding import grouped_figure
from tradeloom.functions.timecols import as_timestamp, epoch_millis, floor_div, time_label, truncate
from tradeloom.operators.candles import candle_aggregates, candles, newest_per_symbol, volume_aggregates

DEFAULT_AS_OF = dt.datetime(2026, 2, 11)
MINUTES_PER_DAY = 1440
HOURS_PER_WEEK = 168
NORMAL_LANDING_LAG_S = 420  # seven minutes: delivery buffer plus load


def trailing_window(trades: DataFrame, as_of=DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """Trades with ``trade_time >= as_of - days`` (inclusive, no upper bound).

    The redundant ``trade_date`` bound lets a table stored by trade date prune
    whole partitions; the exact bound is on ``trade_time``.
    """
    cutoff = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    cutoff = cutoff - dt.timedelta(days=days)
    return trades.where(
        (F.col("trade_date") >= F.lit(cutoff.date())) & (F.col("trade_time") >= as_timestamp(cutoff))
    )


def minute_candles_24h(trades: DataFrame, as_of=DEFAULT_AS_OF, mode: str = "documented") -> DataFrame:
    """Newest 1,440 minute candles of the last day, per symbol."""
    recent = candles(trailing_window(trades, as_of, 1), "minute", mode)
    return newest_per_symbol(recent, MINUTES_PER_DAY)


def hourly_candles_7d(trades: DataFrame, as_of=DEFAULT_AS_OF, mode: str = "documented") -> DataFrame:
    """Newest 168 hourly candles of the last seven days, per symbol."""
    recent = candles(trailing_window(trades, as_of, 7), "hour", mode)
    return newest_per_symbol(recent, HOURS_PER_WEEK)


def volume(trades: DataFrame, unit: str) -> DataFrame:
    """Summed quantity and plain mean price per symbol and bucket."""
    return (
        trades.withColumn("time", truncate(F.col("trade_time"), unit))
        .groupBy("symbol", "time")
        .agg(*volume_aggregates())
    )


def minute_volume_24h(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per symbol-minute volume and mean price over the last day, newest 1,440."""
    return newest_per_symbol(volume(trailing_window(trades, as_of, 1), "minute"), MINUTES_PER_DAY)


def hourly_volume_7d(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per symbol-hour volume and mean price over the last seven days, newest 168."""
    return newest_per_symbol(volume(trailing_window(trades, as_of, 7), "hour"), HOURS_PER_WEEK)


def hourly_candles_with_volume_7d(trades: DataFrame, as_of=DEFAULT_AS_OF, mode: str = "documented") -> DataFrame:
    """Hourly candles and their volume for the last seven days, newest 168 per symbol.

    Candles and volume cover the same buckets, so both are computed by one
    aggregate: one shuffle, no join.
    """
    both = candles(trailing_window(trades, as_of, 7), "hour", mode, extra=volume_aggregates())
    return newest_per_symbol(both, HOURS_PER_WEEK).select(
        "symbol", "time", "open", "high", "low", "close", "volume", "volumeprice"
    )


def _stats_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("volume"),
        F.min("price").alias("minprice"),
        F.max("price").alias("maxprice"),
        F.sum("dollar").alias("totalprice"),
        F.count(F.lit(1)).alias("trades"),
    ]


def stats_24h(trades: DataFrame, as_of=DEFAULT_AS_OF, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Last-day volume, low, high, notional and trade count per symbol, and ``extra`` aggregates."""
    return trailing_window(trades, as_of, 1).groupBy("symbol").agg(*_stats_aggregates(), *extra)


def _sum_as_text(exact: Column, value: Column) -> Column:
    """A sum as displayed, from exact decimals unless a value is too large for them."""
    total = F.when(F.count(exact) == F.count(value), F.try_sum(exact))
    return F.coalesce(grouped_figure(total), grouped_figure(F.sum(value)))


def displayed_stats_24h(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``stats_24h`` with its figures also as text, grouped and with two decimals."""
    price, quantity = (F.col(c).try_cast("decimal(18,8)") for c in ("price", "quantity"))
    texts = (
        _sum_as_text(quantity, F.col("quantity")).alias("volume_text"),
        _sum_as_text(price * quantity, F.col("dollar")).alias("notional_text"),
        grouped_figure(F.count(F.lit(1))).alias("trades_text"),
    )
    return stats_24h(trades, as_of, texts)


def dashboard_reports(trades: DataFrame, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All that the dashboard shows: four charts and the last day's figures, by report name."""
    return {
        "hourly_candles_7d": hourly_candles_7d(trades, as_of),
        "minute_candles_24h": minute_candles_24h(trades, as_of).withColumn("label", time_label(F.col("time"))),
        "minute_volume_24h": minute_volume_24h(trades, as_of),
        "hourly_volume_7d": hourly_volume_7d(trades, as_of),
        "stats_24h": displayed_stats_24h(trades, as_of),
    }


def stats_24h_global(trades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The same statistics over all symbols; a global aggregate, so always one row."""
    return trailing_window(trades, as_of, 1).agg(*_stats_aggregates())


def trade_activity(trades: DataFrame, units: tuple[str, ...] = ("second", "hour")) -> DataFrame:
    """Trades per symbol and bucket for each unit.

    The finest unit is aggregated from trades; coarser units roll up from its
    counts, so the trades are scanned and shuffled once.
    """
    from tradeloom.functions.timecols import unit_seconds

    ordered = sorted(units, key=unit_seconds)
    finest = ordered[0]
    base = (
        trades.withColumn("time", truncate(F.col("trade_time"), finest))
        .groupBy("symbol", "time")
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    parts = [base.select(F.lit(finest).alias("unit"), "symbol", "time", "trades")]
    for unit in ordered[1:]:
        parts.append(
            base.withColumn("time", truncate(F.col("time"), unit))
            .groupBy("symbol", "time")
            .agg(F.sum("trades").alias("trades"))
            .select(F.lit(unit).alias("unit"), "symbol", "time", "trades")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per symbol and trade date: candle, volume, notional, trade count and maker share."""
    return (
        trades.withColumn("time", F.col("trade_date"))
        .groupBy("symbol", "trade_date")
        .agg(
            *candle_aggregates("documented"),
            F.sum("quantity").alias("volume"),
            F.sum("dollar").alias("notional"),
            F.count(F.lit(1)).alias("trades"),
            F.avg(F.col("market_maker").cast("double")).alias("maker_share"),
        )
    )


def top_symbols_by_notional(trades: DataFrame, n: int = 10) -> DataFrame:
    """Per trade date, the ``n`` symbols with the largest notional (ties by symbol)."""
    per_symbol = trades.groupBy("trade_date", "symbol").agg(
        F.sum("dollar").alias("notional"), F.count(F.lit(1)).alias("trades")
    )
    w = Window.partitionBy("trade_date").orderBy(F.col("notional").desc_nulls_last(), F.col("symbol").asc())
    return (
        per_symbol.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("trade_date", "rank", "symbol", "notional", "trades")
    )


def symbol_catalog(trades: DataFrame) -> DataFrame:
    """Every symbol with first and last trade time, trade count and price range."""
    return trades.groupBy("symbol").agg(
        F.min("trade_time").alias("first_trade"),
        F.max("trade_time").alias("last_trade"),
        F.count(F.lit(1)).alias("trades"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def landing_delay_seconds() -> Column:
    """Whole seconds from trade time to landing, rounded down; negative when early."""
    return floor_div(epoch_millis(F.col("landed_at")) - epoch_millis(F.col("trade_time")), 1000)


def landing_delay_report(trades: DataFrame, late_after_s: int = NORMAL_LANDING_LAG_S) -> DataFrame:
    """Per landing hour: trades landed, how many later than the normal lag, max and mean delay."""
    delay = landing_delay_seconds()
    return (
        trades.select(truncate(F.col("landed_at"), "hour").alias("landed_hour"), delay.alias("delay_s"))
        .groupBy("landed_hour")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("delay_s") > late_after_s, True)).alias("late_trades"),
            F.max("delay_s").alias("max_delay_s"),
            F.avg("delay_s").alias("mean_delay_s"),
        )
    )


# Rank error of percentile_approx is 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def landing_lag_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50/p95/p99 of the landing delay per landing day, with exact count and max."""
    return (
        trades.select(F.to_date("landed_at").alias("landed_date"), landing_delay_seconds().alias("delay_s"))
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.percentile_approx(F.col("delay_s").cast("double"), [0.5, 0.95, 0.99], accuracy).alias("_q"),
            F.max("delay_s").alias("max_delay_s"),
        )
        .select(
            "landed_date",
            "trades",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
            "max_delay_s",
        )
    )


def approx_notional_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of notional per symbol and trade date."""
    return (
        trades.where(F.col("dollar").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.percentile_approx("dollar", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "symbol",
            "trade_date",
            "trades",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


# log2 of the HLL sketch size: relative standard error about 0.8%, and small
# sets are held as exact coupon lists.
HLL_LG_K = 14


def approx_distinct_orders_hourly(trades: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct buyer and seller orders per symbol and hour (mergeable HLL sketches)."""

    def estimate(col: str) -> Column:
        return F.coalesce(
            F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint"), F.lit(0).cast("bigint")
        )

    return (
        trades.withColumn("time", truncate(F.col("trade_time"), "hour"))
        .groupBy("symbol", "time")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            estimate("buyer_order_id").alias("buyers"),
            estimate("seller_order_id").alias("sellers"),
        )
    )


def duplicate_trade_report(trades: DataFrame) -> DataFrame:
    """(symbol, trade_id) pairs delivered more than once: copies, files and distinct prices."""
    return (
        trades.groupBy("symbol", "trade_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .where(F.col("copies") > 1)
    )


def vwap_minute(trades: DataFrame) -> DataFrame:
    """Volume-weighted and plain mean price per symbol and minute; the former is null without volume."""
    sums = (
        trades.withColumn("time", truncate(F.col("trade_time"), "minute"))
        .groupBy("symbol", "time")
        .agg(*volume_aggregates(), F.sum(F.col("price") * F.col("quantity")).alias("paid"), F.count(F.lit(1)).alias("trades"))
    )
    vwap = F.when(F.col("volume") != 0, F.col("paid") / F.col("volume"))
    return sums.select("symbol", "time", "volume", vwap.alias("vwap"), "volumeprice", "trades")


def reconcile_trades(landed: DataFrame, ticker: DataFrame) -> DataFrame:
    """Each trade of both feeds once, with how often either delivered it.

    The values are those of the first landed delivery, or of the first ticker
    message where none landed.
    """
    values = ["trade_time", "trade_date", "price", "quantity", "dollar", "buyer_order_id", "seller_order_id", "market_maker"]
    first_landed = F.struct("landed_at", "file_name", "line_no", "envelope_no", *values)
    first_ticker = F.struct("seq", *values)
    both = landed.select("symbol", "trade_id", first_landed.alias("landed"), F.lit(None).alias("ticker")).unionByName(
        ticker.select("symbol", "trade_id", F.lit(None).alias("landed"), first_ticker.alias("ticker"))
    )
    grouped = both.groupBy("symbol", "trade_id").agg(
        F.min("landed").alias("landed"), F.min("ticker").alias("ticker"), F.count("landed").alias("landed_copies"), F.count("ticker").alias("ticker_copies")
    )
    has_landed = F.col("landed_copies") > 0
    return grouped.select(
        "symbol",
        "trade_id",
        *[F.when(has_landed, F.col(f"landed.{c}")).otherwise(F.col(f"ticker.{c}")).alias(c) for c in values],
        F.when(has_landed, "landed").otherwise("ticker").alias("source"),
        "landed_copies",
        "ticker_copies",
    )
