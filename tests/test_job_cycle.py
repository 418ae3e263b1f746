"""The training cycle and stored-table writers are idempotent."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tradeloom.plans import trade_reports
from tradeloom.sources.tables import SCHEMAS

T0 = 1769904000000  # 2026-02-01 00:00:00 UTC in ms


def write_tables(spark, root, minutes=40):
    # Made-up landed trades: two symbols, one trade per minute each.
    lines = []
    for i in range(minutes):
        for k, sym in enumerate(("AAA", "BBB")):
            msg = {"e": "trade", "E": T0 + i * 60000, "s": sym, "t": i * 10 + k, "p": str(100 + i + k), "q": "1",
                   "b": 1, "a": 2, "T": T0 + i * 60000, "m": True, "M": True}
            lines.append(("f", len(lines) + 1, dt.datetime(2026, 2, 2), '{"trade":' + json.dumps(msg, separators=(",", ":")) + "}"))
    spark.createDataFrame(lines, SCHEMAS["trade_records"]).write.parquet(os.path.join(root, "trade_records.parquet"))
    ops = '{"learningRate":0.01,"errorThresh":0.0,"iterations":5,"logPeriod":1,"hiddenLayers":[3],"norm":100}'
    jobs = [(1, dt.datetime(2026, 2, 1), ops, True), (2, dt.datetime(2026, 2, 1), "{broken", True)]
    spark.createDataFrame(jobs, SCHEMAS["train_ops"]).write.parquet(os.path.join(root, "train_ops.parquet"))
    spark.createDataFrame([], SCHEMAS["job_completions"]).write.parquet(os.path.join(root, "job_completions.parquet"))


def test_rebuild_trade_dates_twice_is_one_run(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "store")
    write_tables(spark, root, minutes=5)
    once = sorted(tuple(r) for r in trade_reports.rebuild_trade_dates(spark, root, out=out).collect())
    twice = sorted(tuple(r) for r in trade_reports.rebuild_trade_dates(spark, root, dates=["2026-02-01"], out=out).collect())
    stored = spark.read.parquet(os.path.join(out, "trades"))
    assert once == twice and stored.count() == len(once) == 10
    assert stored.select("trade_date").distinct().collect()[0].trade_date == dt.date(2026, 2, 1)
    assert stored.where(F.col("trade_id").isNull()).count() == 0
