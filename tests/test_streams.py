"""Streams against batch: several micro-batches, a stop and a restart from the checkpoint."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, rows_equal
from tradeloom.functions.rounding import round_half_away
from tradeloom.operators import candles as C
from tradeloom.operators.trades import parse_trades
from tradeloom.sources.tables import read_table
from tradeloom.streaming import ticker as TK
from tradeloom.streaming import trades as TS
from tradeloom.streaming.io import latest_state, read_table_stream, run_until_caught_up


def split_into_files(spark, name, folder, parts, order):
    """Write a table as ``parts`` files in ``order``, so a stream sees several batches."""
    df = read_table(spark, data_dir("sf0.01"), name).withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(1, parts + 1)]


def stage(spark, src, landing, i):
    """Copy one part into the watched folder under a unique file name."""
    spark.read.parquet(src).coalesce(1).write.parquet(os.path.join(landing, f"batch{i}"))


def test_minute_candles_stream_survives_restart(spark, scratch_dir):
    parts = split_into_files(spark, "trade_records", os.path.join(scratch_dir, "src"), 3, "file_name")
    landing = os.path.join(scratch_dir, "landing")
    table, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    for i, p in enumerate(parts):
        stage(spark, p, landing, i)
    stream = spark.readStream.schema(read_table(spark, data_dir("sf0.01"), "trade_records").schema).option(
        "recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
    run_until_caught_up(TS.stream_minute_candles(stream, table, ck, trigger=None))
    batch = C.candles(parse_trades(read_table(spark, data_dir("sf0.01"), "trade_records")), "minute")
    streamed = latest_state(spark, table, ["symbol", "time"]).select(*batch.columns)
    assert rows_equal([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()]) is None
    assert spark.read.parquet(table).select("batch_id").distinct().count() >= 2


def test_restart_adds_late_input_without_duplicates(spark, scratch_dir):
    parts = split_into_files(spark, "trade_records", os.path.join(scratch_dir, "src"), 2, "file_name")
    landing = os.path.join(scratch_dir, "landing")
    raw, ck = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "ck")
    schema = read_table(spark, data_dir("sf0.01"), "trade_records").schema

    def run():
        s = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        run_until_caught_up(TS.land_trade_records(s, raw, ck, trigger=None))

    stage(spark, parts[0], landing, 0)
    run()
    run()  # a restart with nothing new adds nothing
    stage(spark, parts[1], landing, 1)
    run()
    landed = spark.read.parquet(raw)
    expected = TS.raw_envelopes(read_table(spark, data_dir("sf0.01"), "trade_records"))
    assert landed.count() == expected.count()
    key = ["file_name", "line_no", "envelope_no", "raw"]
    assert landed.groupBy(key).count().exceptAll(expected.groupBy(key).count()).count() == 0


def brute_ticks(feed: pd.DataFrame) -> dict:
    out = {}
    last = {}
    for seq, sym, price in feed.sort_values("seq")[["seq", "symbol", "price"]].itertuples(index=False):
        prev = round_half_away(last.get(sym, 0.0), 2)
        out[seq] = (prev, "down" if prev > price else "up")
        last[sym] = price
    return out


def test_tick_direction_stream_matches_sequential(spark, scratch_dir):
    parts = split_into_files(spark, "ticker_feed", os.path.join(scratch_dir, "src"), 3, "seq")
    landing = os.path.join(scratch_dir, "landing")
    for i, p in enumerate(parts):
        stage(spark, p, landing, i)
    schema = read_table(spark, data_dir("sf0.01"), "ticker_feed").schema
    s = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
    table, ck = os.path.join(scratch_dir, "ticks"), os.path.join(scratch_dir, "ck")
    run_until_caught_up(TK.stream_tick_direction(s, table, ck, trigger=None))
    got = {r.seq: (r.prev_price, r.direction) for r in spark.read.parquet(table).collect()}
    msgs = TK.ticker_messages(read_table(spark, data_dir("sf0.01"), "ticker_feed")).select("seq", "symbol", "price").toPandas()
    assert got == brute_ticks(msgs)


def test_ticker_totals_match_batch(spark, scratch_dir):
    feed = read_table(spark, data_dir("sf0.01"), "ticker_feed")
    s = read_table_stream(spark, data_dir("sf0.01"), "ticker_feed")
    table, ck = os.path.join(scratch_dir, "tot"), os.path.join(scratch_dir, "ck")
    run_until_caught_up(TK.stream_running_totals(s, table, ck, trigger=None))
    got = {r.symbol: (r.trades, r.last_price) for r in latest_state(spark, table, ["symbol"]).collect()}
    pdf = TK.ticker_messages(feed).toPandas().sort_values("seq")
    want = {sym: (len(g), g["price"].iloc[-1]) for sym, g in pdf.groupby("symbol")}
    assert got == want
