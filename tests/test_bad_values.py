"""One bad value costs one row, and numbering keeps every row; all inputs are made up for the test."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tradeloom.functions.options import options_key
from tradeloom.functions.sequence import consecutive_ids
from tradeloom.operators.jobs import build_job_options, parse_job_options
from tradeloom.operators.ticker import running_totals, tick_direction
from tradeloom.operators.trades import parse_trades
from tradeloom.streaming.io import read_table_stream

GOOD = '{"trade":{"e":"trade","E":1770000000000,"s":"A","t":7,"p":"1.5","q":"2","T":1770000000000,"m":true}}'


def _trades(spark, records):
    rows = [("f", i, None, r) for i, r in enumerate(records)]
    return parse_trades(spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp_ntz, record string"))


def test_bad_messages_leave_good_ones(spark):
    bad = [GOOD + " junk", GOOD + "}", GOOD.replace(":7,", ":true,"), GOOD.replace('"T":1770000000000', '"T":900000000000000000')]
    assert [r.line_no for r in _trades(spark, [GOOD, *bad]).collect()] == [0]
    late = _trades(spark, [GOOD.replace('"E":1770000000000', '"E":900000000000000000')]).collect()
    assert len(late) == 1 and late[0].event_time is None


def test_form_values(spark):
    rows = [(1, "\t0.7\n", "1", "50", "8,\t4"), (2, "0.7", "1", "50", "99999999999"), (3, "1", "1", "1e12", "8")]
    df = spark.createDataFrame(rows, "request_id long, learn_rate string, error_thresh string, iterations string, hidden_layers string")
    got = {r.request_id: r for r in build_job_options(df.withColumn("email", F.lit("")).withColumn("unique_id", F.lit(""))).collect()}
    assert got[1].valid and got[1].hidden_layers == [8, 4]
    assert not got[2].valid and got[3].valid
    jobs = spark.createDataFrame([(1, None, '{"iterations": 1e12}', True), (2, None, '{"iterations": 5}', True)], "id long, date timestamp_ntz, ops string, train boolean")
    assert {r.id: r.iterations for r in parse_job_options(jobs).collect()} == {1: None, 2: 5}


def test_options_key_covers_the_document(spark):
    texts = ['{"a": 8, "b": [1, 2]}', "{b: [1.0, 2], a: 8.0}", '{"a": "8", "b": [1, 2]}', '{"a": 8, "b": [1, 2], "c": null}', '{"a": 8, "b": [2, 1]}']
    keys = [r.k for r in spark.createDataFrame([(t,) for t in texts], "t string").select(options_key(F.col("t")).alias("k")).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 4


def test_numbering_many_wide_rows(spark, scratch_dir):
    df = spark.range(200_000).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 8).alias("wide")).repartition(16)
    path = os.path.join(scratch_dir, "numbered")
    consecutive_ids(df, [F.col("id")], 1, "n").write.parquet(path)
    assert spark.read.parquet(path).where("n = id + 1").agg(F.count("*"), F.countDistinct("n")).first() == (200_000, 200_000)


def test_trades_without_a_symbol_stay(spark):
    trades = _trades(spark, [GOOD, GOOD.replace('"s":"A",', ""), GOOD.replace('"s":"A",', "").replace(":7,", ":8,")])
    assert sorted((r.symbol or "", r.trade_id, r.trade_count) for r in running_totals(trades).collect()) == [("", 7, 1), ("", 8, 2), ("A", 7, 1)]
    assert tick_direction(trades).count() == 3


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch_dir):
    rows = spark.createDataFrame([(i, None, "ping") for i in range(20)], "seq long, received_at timestamp_ntz, message string")
    rows.repartition(4).write.parquet(os.path.join(scratch_dir, "ticker_feed.parquet"))
    out = os.path.join(scratch_dir, "out")
    query = read_table_stream(spark, scratch_dir, "ticker_feed").writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start(out)
    query.awaitTermination()
    assert spark.read.parquet(out).count() == 20
