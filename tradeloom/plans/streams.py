"""Streaming jobs run over a folder of tables until they have caught up.

Each job streams a table from ``root`` (the folder is watched for the table's
file), writes to ``out`` (default: a fresh folder under the checkpoint root)
and returns the final table. With ``trigger`` left as None the stream
processes what is available and stops; a deployment passes a processing-time
trigger such as ``"300 seconds"`` and keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.session import fresh_dir
from tradeloom.sources.raw_table import files_by_day, pack_files, read_raw
from tradeloom.sources.store import read_stored
from tradeloom.sources.tables import empty_table
from tradeloom.streaming import ticker as TK
from tradeloom.streaming import trades as TS
from tradeloom.streaming.io import latest_state, paths, read_table_stream, run_until_caught_up

VERSIONS = "symbol string, time timestamp_ntz, version int, published_at timestamp_ntz, open double, high double, low double, close double"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "trade_records")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "ticker_feed")


def land_trade_records(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "raw_trades"))
    run_until_caught_up(TS.land_trade_records(_records(spark, root), table, checkpoint, trigger))
    return read_stored(spark, table, TS.raw_envelopes(_records(spark, root)).schema).select(*TS.RAW_COLUMNS)


def compact_raw_trades(spark: SparkSession, table: str) -> DataFrame:
    """Packs the files of the raw table at ``table``; returns what each ingest date holds and in how many files."""
    schema = TS.raw_envelopes(empty_table(spark, "trade_records")).schema
    before = files_by_day(spark, table, schema)
    pack_files(spark, table, schema)
    after = files_by_day(spark, table, schema)
    counts = spark.createDataFrame([(day, n, after[day]) for day, n in before.items()], "day string, files_before long, files_after long")
    held = read_raw(spark, table, schema).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_distinct("file_name").alias("landed_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return held.join(F.broadcast(counts), F.col("ingest_date").cast("string") == F.col("day")).drop("day")


def publish_candles(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    """Every published version of every minute candle."""
    table, checkpoint = paths(out or fresh_dir(spark, "published_candles"))
    run_until_caught_up(TS.publish_candles(_records(spark, root), table, checkpoint, trigger))
    return read_stored(spark, table, VERSIONS).drop("trade_date")


def stream_minute_candles(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "minute_state"))
    run_until_caught_up(TS.stream_minute_candles(_records(spark, root), table, checkpoint, trigger))
    return latest_state(spark, table, ["symbol", "time"], TS.minute_state(_records(spark, root)).schema).select("symbol", "time", "open", "high", "low", "close")


def stream_minute_volume(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "minute_state"))
    run_until_caught_up(TS.stream_minute_candles(_records(spark, root), table, checkpoint, trigger))
    return latest_state(spark, table, ["symbol", "time"], TS.minute_state(_records(spark, root)).schema).select("symbol", "time", "volume", "volumeprice", "trades")


def stream_stats_24h(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "stats_24h"))
    run_until_caught_up(TS.stream_stats_24h(_records(spark, root), table, checkpoint, trigger=trigger))
    return latest_state(spark, table, ["symbol"], TS.stats_state(_records(spark, root)).schema).select("symbol", "volume", "minprice", "maxprice", "totalprice", "trades")


def stream_minute_candles_watermarked(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "minute_closed"))
    run_until_caught_up(TS.stream_minute_candles_watermarked(_records(spark, root), table, checkpoint, trigger=trigger))
    return read_stored(spark, table, TS.watermarked_minute_candles(_records(spark, root)).schema)


def trade_tape_stream(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "trade_tape"))
    run_until_caught_up(TK.stream_trade_tape(_feed(spark, root), table, checkpoint, trigger))
    return read_stored(spark, table, TK.trade_tape(_feed(spark, root)).schema)


def envelope_messages(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "envelopes"))
    run_until_caught_up(TK.stream_envelopes(_feed(spark, root), table, checkpoint, trigger))
    return read_stored(spark, table, TK.envelope_messages(_feed(spark, root)).schema)


def ticker_running_totals(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "ticker_totals"))
    run_until_caught_up(TK.stream_running_totals(_feed(spark, root), table, checkpoint, trigger))
    s = latest_state(spark, table, ["symbol"], TK.totals_state(_feed(spark, root)).schema)
    return s.select(
        "symbol", "trades", "total_quantity", "total_notional", (F.col("total_notional") / F.col("trades")).alias("mean_notional"), "last_price"
    )


def ticker_tick_direction(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "ticker_ticks"))
    run_until_caught_up(TK.stream_tick_direction(_feed(spark, root), table, checkpoint, trigger))
    return read_stored(spark, table, TK.TICK_SCHEMA).drop("batch_id")


def ticker_totals_as_displayed(spark: SparkSession, root: str, out: str | None = None, trigger: str | None = None) -> DataFrame:
    table, checkpoint = paths(out or fresh_dir(spark, "ticker_shown"))
    run_until_caught_up(TK.stream_totals_as_displayed(_feed(spark, root), table, checkpoint, trigger))
    return latest_state(spark, table, ["symbol"], TK.shown_state(_feed(spark, root)).schema).select(
        "symbol", "trades", "quantity_shown", "notional_shown", "mean_shown", "price_shown"
    )
