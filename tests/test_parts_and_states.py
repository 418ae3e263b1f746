"""Values carried across partitions, files, batches and snapshots, against one pass over all rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeloom.functions.options import options_key
from tradeloom.operators.candle_states import candle_states, merge_states, state_candles
from tradeloom.operators.candles import candles
from tradeloom.operators.ordered_scan import ordered_scan, previous, running_sum
from tradeloom.operators.registry import job_board
from tradeloom.operators.ticker import feed_latency_hourly
from tradeloom.operators.trades import parse_trades, quarantine_bad_records
from tradeloom.plans import sql_scripts, streams, trade_reports
from tradeloom.sources.raw_table import read_raw
from tradeloom.sources.tables import SCHEMAS
from tradeloom.streaming import trades as TS
from tradeloom.streaming.io import latest_state, run_until_caught_up, write_changelog

START = dt.datetime(2026, 2, 1)
T0 = 1769904000000  # START in epoch milliseconds


def message(trade_id=1, ms=0, price="10", symbol="A", **more):
    return json.dumps({"e": "trade", "s": symbol, "t": trade_id, "p": price, "q": "1", "T": T0 + ms, **more})


def landed(spark, rows):
    """Made-up landed lines: (landed after so many minutes, trade id, trade time in ms, price)."""
    lines = [("f", k, START + dt.timedelta(minutes=m), '{"trade":' + message(t, ms, str(p)) + "}") for k, (m, t, ms, p) in enumerate(rows)]
    return spark.createDataFrame(lines, SCHEMAS["trade_records"])


def test_scan_of_one_busy_minute(spark):
    rng = random.Random(5)
    rows = [("A" if k % 10 else rng.choice(["B", None]), START, k, rng.choice([None, 1.0, 2.5])) for k in range(3000)]
    df = spark.createDataFrame(rows, "symbol string, trade_time timestamp_ntz, trade_id long, x double").repartition(4)
    values = {"total": running_sum(F.col("x")), "before": previous(F.col("x")), "n": running_sum(F.lit(1))}
    got = {r.trade_id: (r.total, r.before, r.n) for r in ordered_scan(df, "symbol", ["trade_time", "trade_id"], values, partitions=7).collect()}
    state, want = {}, {}
    for symbol, _, k, x in rows:
        total, last, n = state.get(symbol, (None, None, 0))
        total = total if x is None else (total or 0) + x
        want[k] = (total, last, n + 1)
        state[symbol] = (total, last if x is None else x, n + 1)
    assert got == want


def test_previous_message_of_another_hour(spark):
    """The second message by seq arrived an hour before the first."""
    rows = [("A", 1, START + dt.timedelta(hours=1), 5000), ("A", 2, START + dt.timedelta(minutes=59), 4000), ("A", 3, START + dt.timedelta(hours=1), 6000)]
    feed = spark.createDataFrame(rows, "symbol string, seq long, received_at timestamp_ntz, trade_time_ms long")
    got = {r.hour.hour: (r.messages, r.out_of_order) for r in feed_latency_hourly(feed, partitions=2).collect()}
    assert got == {0: (1, 1), 1: (2, 0)}


def test_candles_from_merged_states(spark):
    rng = random.Random(6)
    rows = [(rng.choice("AB"), START + dt.timedelta(seconds=rng.randrange(100_000)), rng.randrange(50), rng.randrange(9) / 2, 1.0, k % 5) for k in range(4000)]
    trades = spark.createDataFrame(rows, "symbol string, trade_time timestamp_ntz, trade_id long, price double, quantity double, part int")
    states = candle_states(trades, "part")
    for unit in ("minute", "hour", "day"):
        merged = state_candles(merge_states(states, unit)).select("symbol", "time", "open", "high", "low", "close", "volume", "trades")
        whole = candles(trades, unit, extra=[F.sum("quantity").alias("volume"), F.count("*").alias("trades")])
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_state_after_snapshots(spark, scratch_dir):
    source, table, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "table", "checkpoint"))

    def run():
        counts = spark.readStream.schema("k long").parquet(source).groupBy("k").count()
        run_until_caught_up(write_changelog(counts, table, checkpoint, ["k"], None, snapshot_every=2))

    for batch in range(5):
        spark.createDataFrame([(k,) for k in range(batch, 7)], "k long").coalesce(1).write.mode("append").parquet(source)
        run()
    want = {k: min(k + 1, 5) for k in range(7)}
    schema = spark.read.parquet(table).drop("batch_id").schema
    assert {r.k: r["count"] for r in latest_state(spark, table, ["k"], schema).collect()} == want
    snapshots = f"{table}.snapshots"
    assert sorted(os.listdir(snapshots)) == ["before=2", "before=4"]
    # A reader takes no file of the batches that the snapshot covers.
    read = latest_state(spark, table, ["k"], schema).inputFiles()
    assert not any(f"batch_id={n}/" in f for f in read for n in range(4))
    os.rename(f"{snapshots}/before=4/_SUCCESS", f"{snapshots}/before=4/_unfinished")  # as if the snapshot had been interrupted
    assert {r.k: r["count"] for r in latest_state(spark, table, ["k"]).collect()} == want


def test_published_versions(spark, scratch_dir):
    """Minute 0 is due at minute 8; later trades correct it, and one that changes no price doesn't."""
    rows = [(1, 1, 0, 10), (8, 2, 1000, 12), (9, 3, 2000, 11), (20, 4, 3000, 11), (30, 5, 400, 30), (40, 6, 61_000, 5), (30, 5, 400, 30), (50, 7, 59_000, 1)]
    want = [
        (0, 1, 8, 10.0, 12.0, 10.0, 12.0),
        (0, 2, 9, 10.0, 12.0, 10.0, 11.0),
        (0, 3, 30, 10.0, 30.0, 10.0, 11.0),
        (0, 4, 50, 10.0, 30.0, 1.0, 1.0),
        (1, 1, 40, 5.0, 5.0, 5.0, 5.0),
    ]
    for order in (rows, rows[::-1]):  # read in either order, a batch for each record, stopped in between
        source, out = (os.path.join(scratch_dir, f"{name}{order is rows}") for name in ("source", "out"))
        for row in order:
            landed(spark, [row]).coalesce(1).write.mode("append").parquet(os.path.join(source, "trade_records.parquet"))
            if row[1] in (3, 6):
                streams.publish_candles(spark, source, out)
        minute = lambda t: int((t - START).total_seconds() // 60)
        got = streams.publish_candles(spark, source, out).collect()
        assert sorted((minute(r.time), r.version, minute(r.published_at), r.open, r.high, r.low, r.close) for r in got) == want


def test_packed_raw_table(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "out")
    table = os.path.join(out, "table")
    schema = TS.raw_envelopes(landed(spark, [(0, 1, 0, 1)])).schema
    content = lambda: sorted((r.landed_at, r.raw, r.ingest_date) for r in read_raw(spark, table, schema).collect())

    def land(*rows):
        landed(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(source, "trade_records.parquet"))
        streams.land_trade_records(spark, source, out)

    for k in range(3):
        land((k, 1, 0, 1), (k, 1, 0, 1), (1500, k, 0, 2))
    before = content()
    report = {r.ingest_date.day: (r.envelopes, r.files_before, r.files_after) for r in streams.compact_raw_trades(spark, table).collect()}
    assert report == {1: (6, 3, 1), 2: (3, 3, 1)} and content() == before
    again = streams.compact_raw_trades(spark, table).collect()
    assert all(r.files_before == r.files_after == 1 for r in again) and len(os.listdir(f"{table}.packed/rows")) == 1
    land((5, 9, 0, 9))
    before = content()
    assert len(before) == 10
    streams.compact_raw_trades(spark, table)
    assert content() == before
    last = max((os.path.join(f"{table}.packed/replaced", run) for run in os.listdir(f"{table}.packed/replaced")), key=os.path.getmtime)
    os.rename(f"{last}/_SUCCESS", f"{last}/_unfinished")  # as if the run had stopped before its list was complete
    assert content() == before
    streams.compact_raw_trades(spark, table)
    assert content() == before


def test_values_that_are_no_numbers(spark):
    good = message()
    bad = {"missing_time": message(T=True), "missing_price": message(p=True), "not_json": None}
    records = ['{"trade":%s}' % m for m in (good, message(q=True), bad["missing_time"], bad["missing_price"])] + ['{"trade":%s},{"trade":%s}' % (good, good)]
    df = spark.createDataFrame([("f", k, START, r) for k, r in enumerate(records)], SCHEMAS["trade_records"])
    assert sorted((r.line_no, r.price, r.quantity) for r in parse_trades(df).collect()) == [(0, 10.0, 1.0), (1, 10.0, None)]
    assert sorted((r.line_no, r.reason) for r in quarantine_bad_records(df).collect()) == [(2, "missing_time"), (3, "missing_price"), (4, "not_json")]


def test_equal_options_share_a_key(spark):
    same = [
        ['{"a": {"z": 1, "b": [1e0, 2]}}', '{a: {b: [1.0, 2.00], "z": 1}}'],
        ['{"a": 9007199254740993}'],
        ['{"a": 9007199254740992}'],
        ['{"a": "1.0"}'],
        ['{"a": "1"}'],
        ['{"a": 1000}', '{"a": 1e3}', '{"a": 1000.0}'],
        ['{"a": -1000}'],
        ['{"a": 0}', '{"a": 0.00}'],
        ['{"a": "x\\"1.0"}'],
        ['{"a": null}'],
        ["{}"],
    ]
    rows = [(group, text) for group, texts in enumerate(same) for text in texts]
    keys = spark.createDataFrame(rows, "g int, t string").select("g", options_key(F.col("t")).alias("k")).distinct().collect()
    assert len(keys) == len({r.k for r in keys}) == len(same)


def test_reports_read_stored_trades(spark, scratch_dir):
    days = [(0, 1, 0, 10), (0, 2, 86_400_000 * 9, 20), (0, 3, 86_400_000 * 9 + 5000, 30)]
    landed(spark, days).write.parquet(os.path.join(scratch_dir, "trade_records.parquet"))
    before = trade_reports.stats_24h(spark, scratch_dir).collect()
    trade_reports.store_typed_trades(spark, scratch_dir, out=scratch_dir)
    stored = trade_reports.stats_24h(spark, scratch_dir)
    assert stored.collect() == before and before[0].trades == 2
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan and "parse_json" not in plan


def test_sql_script(spark, scratch_dir):
    landed(spark, [(0, 1, 0, 10), (0, 2, 1000, 20)]).write.parquet(os.path.join(scratch_dir, "trade_records.parquet"))
    for name in ("train_ops", "models", "guesses"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    statements = ("SELECT trade_id, symbol, null FROM TRADES", "SELECT broken", "SELECT open, close AS open FROM btc_candle_minutes", "SELECT 1 / (trade_id - 1) FROM trades", "SELECT id FROM trainOps")
    rows = sql_scripts.run_sql_script(spark, scratch_dir, statements).collect()
    assert sorted((r.statement, r.ok, str(r.fields)) for r in rows) == sorted([
        (1, True, "['1', 'A', None]"), (1, True, "['2', 'A', None]"), (2, False, "None"), (3, True, "['10.0', '20.0']"), (4, False, "None"),
    ])
