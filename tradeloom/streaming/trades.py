"""Streams over landed trade records: landing, live candles, volume and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.timecols import as_timestamp, truncate
from tradeloom.operators.candles import candle_aggregates
from tradeloom.operators.publication import candle_versions, publication_states
from tradeloom.operators.reports import DEFAULT_AS_OF
from tradeloom.operators.trades import parse_trades
from tradeloom.sources import store
from tradeloom.sources.landing import split_landed_records
from tradeloom.streaming.io import DEFAULT_TRIGGER, start, write_changelog, write_files

RAW_COLUMNS = ["file_name", "line_no", "envelope_no", "landed_at", "ingest_date", "raw"]


def raw_envelopes(records: DataFrame) -> DataFrame:
    """One row per envelope of each landed line, with its ingest date."""
    return split_landed_records(records).select(
        "file_name", "line_no", "envelope_no", "landed_at", F.to_date("landed_at").alias("ingest_date"), "raw"
    )


def land_trade_records(records: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Append every envelope of the landed stream to the raw table, stored by ingest date.

    The file sink and the checkpoint make the landing exactly-once across
    stops and restarts.
    """
    return write_files(raw_envelopes(records), table, checkpoint, ["ingest_date"], trigger)


def minute_state(records: DataFrame) -> DataFrame:
    """Streaming minute candles with volume, mean price and trade count per symbol-minute."""
    trades = parse_trades(records)
    return (
        trades.withColumn("time", truncate(F.col("trade_time"), "minute"))
        .groupBy("symbol", "time")
        .agg(
            *candle_aggregates("documented"),
            F.sum("quantity").alias("volume"),
            F.avg("price").alias("volumeprice"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def stream_minute_candles(records: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep minute candles (and volume) current as records land; no trade is dropped."""
    return write_changelog(minute_state(records), table, checkpoint, ["symbol", "time"], trigger)


def publish_candles(records: DataFrame, table: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Publish each minute candle when its trades should have landed, and each later correction as a new version.

    Every batch leaves the states of its trades in ``table.states``, and the
    versions of the days it touches are merged from all states of those days.
    A repeated batch replaces what it left, so the result doesn't depend on
    restarts, on batch boundaries or on the order in which records are read.
    """
    states_path = f"{table.rstrip('/')}.states"

    def write_batch(trades: DataFrame, batch_id: int) -> None:
        spark = trades.sparkSession
        states = publication_states(trades).select("*", F.to_date("time").alias("trade_date"), F.lit(batch_id).cast("long").alias("batch_id"))
        store.replace_partitions(states, states_path, ["trade_date", "batch_id"])
        stored = store.read_stored(spark, states_path, states.schema)
        days = [r.trade_date for r in stored.where(F.col("batch_id") == batch_id).select("trade_date").distinct().collect()]
        if days:
            versions = candle_versions(stored.where(F.col("trade_date").isin(days))).withColumn("trade_date", F.to_date("time"))
            store.replace_partitions(versions, table, ["trade_date"])

    writer = parse_trades(records).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def stats_state(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming per-symbol statistics of trades at or after ``as_of`` minus one day."""
    cutoff = (as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))) - dt.timedelta(days=1)
    trades = parse_trades(records).where(F.col("trade_time") >= as_timestamp(cutoff))
    return trades.groupBy("symbol").agg(
        F.sum("quantity").alias("volume"),
        F.min("price").alias("minprice"),
        F.max("price").alias("maxprice"),
        F.sum("dollar").alias("totalprice"),
        F.count(F.lit(1)).alias("trades"),
    )


def stream_stats_24h(records: DataFrame, table: str, checkpoint: str, as_of=DEFAULT_AS_OF, trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return write_changelog(stats_state(records, as_of), table, checkpoint, ["symbol"], trigger)


def watermarked_minute_candles(records: DataFrame, delay: str = "7 minutes") -> DataFrame:
    """Minute candles that close a minute once the event-time watermark passes it.

    Trades behind the watermark are dropped; batch candles stay authoritative.
    Watermarks need a zoned timestamp, so trade time is read in the session
    zone (UTC) for the window and turned back into wall-clock time.
    """
    trades = parse_trades(records).withColumn("_event", F.col("trade_time").cast("timestamp"))
    return (
        trades.withWatermark("_event", delay)
        .groupBy("symbol", F.window("_event", "1 minute"))
        .agg(*candle_aggregates("documented"))
        .select(
            "symbol",
            F.col("window.start").cast("timestamp_ntz").alias("time"),
            "open",
            "high",
            "low",
            "close",
        )
    )


def stream_minute_candles_watermarked(
    records: DataFrame, table: str, checkpoint: str, delay: str = "7 minutes", trigger: str | None = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append each closed minute candle once, after the watermark passes it."""
    return write_files(watermarked_minute_candles(records, delay), table, checkpoint, None, trigger)
