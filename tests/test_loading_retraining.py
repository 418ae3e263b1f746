"""Incremental loads, emptied dates, replaced models and retraining on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from tradeloom.operators.jobs import jobs_to_repeat
from tradeloom.plans import loading, trade_reports
from tradeloom.sources import store
from tradeloom.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 2, 1)
T0 = 1769904000000  # 2026-02-01 00:00:00 UTC in ms


def envelope(trade_id, minute, price="10"):
    return '{"trade":' + json.dumps({"e": "trade", "s": "A", "t": trade_id, "p": price, "q": "1", "T": T0 + minute * 60000}) + "}"


# Made-up landed lines; the second file's trade falls into a minute of the first.
FIRST = [("f1", 1, DAY, envelope(1, 0) + envelope(2, 1441, "12")), ("f1", 2, DAY, None), ("f1", 3, DAY, "junk"), (None, 1, DAY, "")]
SECOND = [("f2", 1, DAY, envelope(3, 0, "30"))]


def write_records(spark, root, rows):
    spark.createDataFrame(rows, SCHEMAS["trade_records"]).write.parquet(os.path.join(root, "trade_records.parquet"))
    return root


def tables(spark, out):
    keep = {"trades": ["file_name", "trade_id", "trade_date", "price"], "quarantine": ["file_name", "line_no", "reason"], "minute_candles": ["symbol", "time", "high", "low"]}
    return {name: sorted(map(str, spark.read.parquet(os.path.join(out, name)).select(*columns).collect())) for name, columns in keep.items()}


def test_loads_in_parts_equal_one_load(spark, scratch_dir):
    part = write_records(spark, os.path.join(scratch_dir, "part"), FIRST)
    whole = write_records(spark, os.path.join(scratch_dir, "whole"), FIRST + SECOND)
    out, once = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "once")
    loading.load_landed_files(spark, part, out)
    # A stopped load: its trades are stored, but its report is not.
    stopped = trade_reports.trades(spark, whole).where("file_name = 'f2'").withColumn("load", F.lit(2))
    store.replace_partitions(stopped, os.path.join(out, "trades"), ["trade_date", "load"])
    for _ in range(2):
        report = {r.file_name: tuple(r)[2:] for r in loading.load_landed_files(spark, whole, out).collect()}
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert report == {
        "f1": (3, 3, 2, 2, DAY, DAY + dt.timedelta(minutes=1441), [first, second]),
        None: (1, 0, 0, 1, None, None, []),
        "f2": (1, 1, 1, 0, DAY, DAY, [first]),
    }
    assert {r.file_name: tuple(r)[2:] for r in loading.load_landed_files(spark, whole, once).collect()} == report
    assert tables(spark, out) == tables(spark, once)
    assert len(tables(spark, out)["trades"]) == 3


def test_load_of_an_empty_table(spark, scratch_dir):
    root = write_records(spark, os.path.join(scratch_dir, "none"), [])
    assert loading.load_landed_files(spark, root, os.path.join(scratch_dir, "out")).count() == 0


def test_rebuild_empties_a_date_without_trades(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    trade_reports.rebuild_trade_dates(spark, write_records(spark, os.path.join(scratch_dir, "a"), FIRST), out=out)
    later = write_records(spark, os.path.join(scratch_dir, "b"), SECOND)
    assert trade_reports.rebuild_trade_dates(spark, later, dates=["2026-02-02"], out=out).count() == 0
    assert [r.trade_id for r in spark.read.parquet(os.path.join(out, "trades")).collect()] == [1]


def test_replace_rows_keeps_other_pairs(spark, scratch_dir):
    path = os.path.join(scratch_dir, "models")
    schema = "job_id long, symbol string, model string"
    store.replace_rows(spark.createDataFrame([(1, "A", "old"), (1, "B", "old"), (2, "A", "old")], schema), path, ["job_id", "symbol"], ["job_id"])
    store.replace_rows(spark.createDataFrame([(1, "A", "new")], schema), path, ["job_id", "symbol"], ["job_id"])
    assert {(r.job_id, r.symbol, r.model) for r in spark.read.parquet(path).collect()} == {(1, "A", "new"), (1, "B", "old"), (2, "A", "old")}


def test_jobs_to_repeat(spark):
    # Jobs 1 and 2 have equal options; those of job 3 are pending as job 4.
    jobs = spark.createDataFrame(
        [(1, DAY, '{"norm":1,"iterations":2}', False), (2, DAY, '{iterations:2,norm:1}', False), (3, DAY, '{"norm":3}', False), (4, DAY, '{"norm":3}', True), (5, DAY, '{"norm":5}', False)],
        SCHEMAS["train_ops"],
    )
    none = spark.createDataFrame([], SCHEMAS["job_completions"])
    chosen = spark.createDataFrame([(1,), (2,), (3,)], "job_id long")
    assert [tuple(r) for r in jobs_to_repeat(chosen, jobs, none, F.lit(DAY).cast("timestamp_ntz")).collect()] == [(6, DAY, '{"norm":1,"iterations":2}', True)]
