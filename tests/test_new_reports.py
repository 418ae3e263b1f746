"""Gaps, weighted prices, reconciliation, naive baselines and stored networks on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
from tradeloom.operators import reports as R
from tradeloom.operators.candles import candle_gaps

T0 = dt.datetime(2026, 2, 1, 23, 57)
CANDLE = "symbol string, time timestamp_ntz, open double, high double, low double, close double"


def at(minute: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minute)


def candle_rows(spark, minutes):
    return spark.createDataFrame([(s, at(m), 1.0, 1.0, 1.0, float(c)) for s, m, c in minutes], CANDLE)


def test_candle_gaps(spark):
    rows = candle_rows(spark, [("A", 0, 1), ("A", 1, 1), ("A", 6, 1), ("B", 2, 1), ("B", 4, 1), (None, 0, 1), (None, 2, 1)])
    got = {tuple(r) for r in candle_gaps(rows).collect()}
    assert got == {("A", at(2), at(5), 4, 2), ("B", at(3), at(3), 1, 1), (None, at(1), at(1), 1, 0)}


def test_vwap_minute(spark):
    trades = spark.createDataFrame(
        [("A", at(0), 10.0, 1.0), ("A", at(0), 20.0, 3.0), ("A", at(0), 60.0, None), ("A", at(1), 5.0, 0.0), (None, at(0), 7.0, None)],
        "symbol string, trade_time timestamp_ntz, price double, quantity double",
    )
    got = {(r.symbol, r.time): (r.volume, r.vwap, r.volumeprice, r.trades) for r in R.vwap_minute(trades).collect()}
    assert got == {("A", at(0)): (4.0, 17.5, 30.0, 3), ("A", at(1)): (0.0, None, 5.0, 1), (None, at(0)): (None, None, 7.0, 1)}


def test_reconcile_trades(spark):
    values = "trade_time timestamp_ntz, trade_date date, price double, quantity double, dollar double, buyer_order_id long, seller_order_id long, market_maker boolean"
    v = lambda price: (at(0), at(0).date(), price, 1.0, price, 1, 2, True)
    landed = spark.createDataFrame(
        [("A", 1, at(9), "f2", 1, 1, *v(2.0)), ("A", 1, at(8), "f1", 5, 1, *v(1.0)), (None, 1, at(8), "f1", 6, 1, *v(3.0))],
        f"symbol string, trade_id long, landed_at timestamp_ntz, file_name string, line_no int, envelope_no int, {values}",
    )
    ticker = spark.createDataFrame([("A", 1, 1, *v(9.0)), ("A", 2, 3, *v(5.0)), ("A", 2, 2, *v(4.0))], f"symbol string, trade_id long, seq long, {values}")
    got = {(r.symbol, r.trade_id): (r.price, r.source, r.landed_copies, r.ticker_copies) for r in R.reconcile_trades(landed, ticker).collect()}
    assert got == {("A", 1): (1.0, "landed", 2, 1), (None, 1): (3.0, "landed", 1, 0), ("A", 2): (4.0, "ticker", 0, 2)}


def test_displayed_stats(spark):
    now = R.DEFAULT_AS_OF - dt.timedelta(hours=1)
    rows = [("A", 1234567.8, 1.0), ("A", 0.005, 1.0), ("B", 2.0, None), ("C", 1e15, 2.0)]
    trades = spark.createDataFrame(
        [(s, now, now.date(), p, q, None if q is None else p * q) for s, p, q in rows],
        "symbol string, trade_time timestamp_ntz, trade_date date, price double, quantity double, dollar double",
    )
    got = {r.symbol: (r.volume_text, r.notional_text, r.trades_text) for r in R.displayed_stats_24h(trades).collect()}
    assert got == {"A": ("2.00", "1,234,567.81", "2.00"), "B": (None, None, "1.00"), "C": ("2.00", "2,000,000,000,000,000.00", "1.00")}


def test_dashboard_reads_stored_trades_by_date(spark, scratch_dir):
    from conftest import data_dir
    from tradeloom.plans import trade_reports as P

    shown = P.refresh_dashboard(spark, data_dir("sf0.001"), scratch_dir)
    stats = {(r.symbol, r.trades) for r in shown.where("report = 'stats_24h'").collect()}
    assert stats == {(r.symbol, r.trades) for r in P.stats_24h(spark, data_dir("sf0.001")).collect()} and stats
    assert shown.where("report = 'minute_candles_24h' and (label is null or label <> date_format(time, 'HH:mm:ss'))").count() == 0
    stored = spark.read.parquet(f"{scratch_dir}/trades")
    plan = R.stats_24h(stored)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
