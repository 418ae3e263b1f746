"""Running totals, tick direction and feed latency, in trade or arrival order per symbol.

All three depend on a symbol's earlier rows. They use ``ordered_scan``, which
spreads a busy symbol, and even its busiest minute, over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.timecols import epoch_millis, truncate
from tradeloom.operators.ordered_scan import ordered_scan, previous, running_sum

TRADE_ORDER = ["trade_time", "trade_id", "price"]


def running_totals(trades: DataFrame, partitions: int | None = None) -> DataFrame:
    """At every trade: the symbol's running count, quantity, notional and mean notional."""
    t = trades.select("symbol", "trade_id", "trade_time", "price", "quantity", "dollar")
    totals = {"trade_count": running_sum(F.lit(1)), "total_quantity": running_sum(F.col("quantity")), "total_notional": running_sum(F.col("dollar"))}
    counted = ordered_scan(t, "symbol", TRADE_ORDER, totals, partitions)
    return counted.drop("quantity", "dollar").withColumn("mean_notional", F.col("total_notional") / F.col("trade_count"))


def tick_colour(prev_price: Column, price: Column) -> Column:
    """``down`` when the previous (rounded) price is above this one, else ``up``."""
    return F.when(prev_price > price, F.lit("down")).otherwise(F.lit("up"))


def tick_direction(trades: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each trade marked up or down against the previous trade's price rounded to 2 places."""
    t = trades.select("symbol", "trade_id", "trade_time", "price")
    ticks = ordered_scan(t, "symbol", TRADE_ORDER, {"_prev": previous(F.col("price"))}, partitions)
    ticks = ticks.withColumn("prev_price", F.round(F.coalesce("_prev", F.lit(0.0)), 2)).drop("_prev")
    return ticks.withColumn("direction", tick_colour(F.col("prev_price"), F.col("price")))


def feed_latency_hourly(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Delay from trade time to arrival of live messages, per symbol and arrival hour.

    ``messages`` are valid ticker messages with ``seq``, ``received_at`` and
    ``trade_time_ms``. A message is out of order when its trade time is below
    that of the same symbol's previous message by seq, whatever hour that arrived in.
    """
    m = messages.select(
        "symbol",
        "seq",
        "trade_time_ms",
        truncate(F.col("received_at"), "hour").alias("hour"),
        (epoch_millis(F.col("received_at")) - F.col("trade_time_ms")).alias("latency_ms"),
    )
    return (
        ordered_scan(m, "symbol", ["seq"], {"_prev": previous(F.col("trade_time_ms"))}, partitions)
        .groupBy("symbol", "hour")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.max("latency_ms").alias("max_latency_ms"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            F.count(F.when(F.col("trade_time_ms") < F.col("_prev"), True)).alias("out_of_order"),
        )
    )
