"""Approximate reports against exact brute force on the sf0.01 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from tradeloom.functions.timecols import truncate
from tradeloom.plans import trade_reports as P


def test_distinct_orders_within_bounds(spark):
    root = data_dir("sf0.01")
    approx = P.approx_distinct_orders_hourly(spark, root)
    exact = (
        P.trades(spark, root)
        .withColumn("time", truncate(F.col("trade_time"), "hour"))
        .groupBy("symbol", "time")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("buyer_order_id").alias("eb"), F.count_distinct("seller_order_id").alias("es"))
    )
    rows = approx.join(exact, ["symbol", "time"]).collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r.trades == r.n
        for got, want in ((r.buyers, r.eb), (r.sellers, r.es)):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want


def test_notional_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    approx = {(r.symbol, r.trade_date): r for r in P.approx_notional_quantiles(spark, root).collect()}
    values = (
        P.trades(spark, root).where(F.col("dollar").isNotNull()).groupBy("symbol", "trade_date").agg(F.sort_array(F.collect_list("dollar")).alias("v"))
    )
    for r in values.collect():
        a = approx[(r.symbol, r.trade_date)]
        n = len(r.v)
        assert a.trades == n
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
