"""Streamed figures against values worked out by hand, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tradeloom.plans import streams, trade_reports
from tradeloom.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 2, 10, 12)
T0 = int(NOON.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

# Made-up trades: symbol, seconds after noon, price, quantity.
TRADES = [("A", 1, 10.0, 1.0), ("A", 5, 14.0, 3.0), ("A", 2, 9.0, 0.5), ("A", 600, 20.0, 2.0), ("B", 30, 5.0, 4.0), ("B", -90_000, 1.0, 1.0)]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """A folder with the trades as landed lines and as live messages, and one broken line in each."""
    root = str(tmp_path_factory.mktemp("feeds"))
    messages = [json.dumps({"e": "trade", "s": s, "t": i, "p": str(p), "q": str(q), "T": T0 + 1000 * sec}) for i, (s, sec, p, q) in enumerate(TRADES)] + ["{broken"]
    landed = [("f", i, NOON + dt.timedelta(seconds=15), '{"trade":' + m + "}") for i, m in enumerate(messages)]
    spark.createDataFrame(landed, SCHEMAS["trade_records"]).coalesce(1).write.parquet(f"{root}/trade_records.parquet")
    live = [(i, NOON, m) for i, m in enumerate(messages)]
    spark.createDataFrame(live, SCHEMAS["ticker_feed"]).coalesce(1).write.parquet(f"{root}/ticker_feed.parquet")
    return root


def at(seconds: int) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def test_minute_volume(spark, feeds):
    rows = sorted(tuple(r) for r in streams.stream_minute_volume(spark, feeds).collect())
    assert rows == [("A", at(0), 4.5, 11.0, 3), ("A", at(600), 2.0, 20.0, 1), ("B", at(-90_000), 1.0, 1.0, 1), ("B", at(0), 4.0, 5.0, 1)]


def test_last_day(spark, feeds):
    rows = sorted(tuple(r) for r in streams.stream_stats_24h(spark, feeds).collect())
    assert rows == [("A", 6.5, 9.0, 20.0, 10.0 + 42.0 + 4.5 + 40.0, 4), ("B", 4.0, 5.0, 5.0, 20.0, 1)]


def test_only_minutes_behind_the_watermark_are_closed(spark, feeds):
    rows = {(r.symbol, r.time): (r.open, r.high, r.low, r.close) for r in streams.stream_minute_candles_watermarked(spark, feeds).collect()}
    assert rows == {("A", at(0)): (10.0, 14.0, 9.0, 14.0), ("B", at(0)): (5.0, 5.0, 5.0, 5.0), ("B", at(-90_000)): (1.0, 1.0, 1.0, 1.0)}


def test_tape_and_displayed_totals(spark, feeds):
    tape = sorted(tuple(r) for r in streams.trade_tape_stream(spark, feeds).collect())
    assert tape == [(i, s, at(sec), p, q, round(p * q, 2)) for i, (s, sec, p, q) in enumerate(TRADES)]
    shown = sorted(tuple(r) for r in streams.ticker_totals_as_displayed(spark, feeds).collect())
    assert shown == [("A", 4, 6.5, 96.5, 24.13, 20.0), ("B", 2, 5.0, 21.0, 10.5, 1.0)]


def test_landing_lag(spark, feeds):
    rows = trade_reports.landing_lag_quantiles(spark, feeds).collect()
    delays = sorted(15 - sec for _, sec, _, _ in TRADES)
    assert [(r.landed_date, r.trades, r.p50, r.max_delay_s) for r in rows] == [(NOON.date(), 6, delays[2], delays[-1])]
