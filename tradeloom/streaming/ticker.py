"""The live ticker over the stream of bare feed messages.

Arrival order is ``seq``. Running totals are a built-in streaming aggregate.
Tick colour depends on the symbol's previous message: Spark finds it inside each
micro-batch, and only the last price of every symbol is carried to the next.
The page's re-rounded figures depend on all earlier rounding, so they keep
per-symbol state with ``applyInPandasWithState``; each call sorts the symbol's
rows of one micro-batch by ``seq`` and carries the state forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tradeloom.functions.rounding import round_half_away
from tradeloom.operators.ticker import tick_colour
from tradeloom.operators.trades import parse_messages
from tradeloom.sources import store
from tradeloom.sources.landing import envelope_messages
from tradeloom.streaming.io import DEFAULT_TRIGGER, start, write_changelog, write_files

TICK_SCHEMA = "seq long, symbol string, price double, prev_price double, direction string"
SHOWN_SCHEMA = "symbol string, trades long, quantity_shown double, notional_shown double, mean_shown double, price_shown double, last_seq long"
SHOWN_STATE = "trades long, quantity_shown double, notional_shown double, mean_shown double, price_shown double, last_seq long"


def ticker_messages(feed: DataFrame) -> DataFrame:
    """Valid ticker messages with their arrival sequence and time (batch or stream)."""
    return parse_messages(feed, "message", ("seq", "received_at"))


def trade_tape(feed: DataFrame) -> DataFrame:
    """Symbol, time, price, quantity and notional (2 places) of every valid message."""
    return ticker_messages(feed).select(
        "seq", "symbol", "trade_time", "price", "quantity", F.round(F.col("price") * F.col("quantity"), 2).alias("notional")
    )


def stream_trade_tape(feed: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return write_files(trade_tape(feed), table, checkpoint, None, trigger)


def stream_envelopes(feed: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Wrap each live message as the collector lands it, as a stream."""
    return write_files(envelope_messages(feed), table, checkpoint, None, trigger)


def totals_state(feed: DataFrame) -> DataFrame:
    """Streaming per-symbol totals: count, quantity, notional and the last price by seq."""
    msgs = ticker_messages(feed)
    return msgs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("total_notional"),
        F.max_by("price", "seq").alias("last_price"),
    )


def stream_running_totals(feed: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return write_changelog(totals_state(feed), table, checkpoint, ["symbol"], trigger)


def _sorted_rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values("seq", kind="mergesort")


def _last_prices(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """``(symbol, last_price)`` as the batch before ``batch_id`` left them."""
    schema = "symbol string, last_price double"
    earlier = [int(name.partition("=")[2]) for name in store.children(spark, path) if name.startswith("batch_id=")]
    before = max((n for n in earlier if n < batch_id), default=None)
    return spark.createDataFrame([], schema) if before is None else spark.read.schema(schema).parquet(f"{path}/batch_id={before}")


def batch_ticks(messages: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Up or down tick of each of a batch's ``messages(seq, symbol, price)``; a symbol's first is compared with its last price before."""
    own = messages.withColumn("_prev", F.lag("price").over(Window.partitionBy("symbol").orderBy("seq")))
    known = last_prices.withColumnRenamed("symbol", "_symbol")
    before = own.join(known, F.col("symbol").eqNullSafe(F.col("_symbol")), "left")
    prev = F.round(F.coalesce("_prev", "last_price", F.lit(0.0)), 2)
    return before.select("seq", "symbol", "price", prev.alias("prev_price"), tick_colour(prev, F.col("price")).alias("direction"))


def stream_tick_direction(feed: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Streaming up or down tick per message, in ``table/batch_id=N``.

    Each batch leaves the last price of every symbol in ``table.last``, all
    that the next one needs to know. A repeated batch replaces what it left.
    """
    last_path = f"{table.rstrip('/')}.last"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last = _last_prices(batch.sparkSession, last_path, batch_id)
        batch.persist()
        batch_ticks(batch, last).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{table}/batch_id={batch_id}")
        now = batch.select("symbol", "price", "seq").unionByName(last.select("symbol", F.col("last_price").alias("price"), F.lit(None).cast("long").alias("seq")))
        # A price of this batch outranks one from before, which has no seq.
        newest = now.groupBy("symbol").agg(F.max_by("price", F.coalesce("seq", F.lit(-(2**63)))).alias("last_price"))
        newest.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{last_path}/batch_id={batch_id}")
        batch.unpersist()

    messages = ticker_messages(feed).select("seq", "symbol", "price")
    return start(messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), trigger)


def _shown_step(key, pdfs, state):
    rows = _sorted_rows(pdfs)
    if rows.empty:
        return
    if state.exists:
        n, q_shown, d_shown, m_shown, p_shown, _ = state.get
    else:
        n, q_shown, d_shown, m_shown, p_shown = 0, 0.0, 0.0, None, None
    for price, qty in zip(rows["price"].to_numpy(), rows["quantity"].to_numpy()):
        q = 0.0 if qty is None or qty != qty else float(qty)
        n += 1
        q_shown = round_half_away(q_shown + q, 6)
        d_shown = round_half_away(d_shown + float(price) * q, 2)
        m_shown = round_half_away(d_shown / n, 2)
        p_shown = round_half_away(float(price), 2)
    last_seq = int(rows["seq"].iloc[-1])
    state.update((n, q_shown, d_shown, m_shown, p_shown, last_seq))
    yield pd.DataFrame(
        [(key[0], n, q_shown, d_shown, m_shown, p_shown, last_seq)],
        columns=["symbol", "trades", "quantity_shown", "notional_shown", "mean_shown", "price_shown", "last_seq"],
    )


def shown_state(feed: DataFrame) -> DataFrame:
    """Streaming ticker figures re-rounded after every message, as the page shows them."""
    msgs = ticker_messages(feed).select("seq", "symbol", "price", "quantity")
    return msgs.groupBy("symbol").applyInPandasWithState(
        _shown_step, SHOWN_SCHEMA, SHOWN_STATE, "update", GroupStateTimeout.NoTimeout
    )


def stream_totals_as_displayed(feed: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return write_changelog(shown_state(feed), table, checkpoint, ["symbol"], trigger)
