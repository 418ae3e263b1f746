"""Hand-built trades: ordering, rounding, splitting and quarantine rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tradeloom.operators import candles as C
from tradeloom.operators import reports as R
from tradeloom.operators.trades import parse_trades, quarantine_bad_records
from tradeloom.sources.landing import split_landed_records
from tradeloom.sources.tables import SCHEMAS

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC
# (trade id, offset ms, price, quantity): one symbol, made up for the test.
TRADES = [(1, 100, 100, 1), (2, 300, 101, 2), (3, 20000, 105, 0.5), (4, 40000, 95, 1.5),
          (5, 59100, 102, 1), (6, 59400, 103, 2), (7, 59600, 104, 1), (8, 185000, 104, 3)]
LANDED = dt.datetime(2024, 1, 1, 0, 10)


def message(t, offset, p, q, symbol="BNBBTC"):
    return json.dumps({"e": "trade", "E": BASE_MS + offset + 4, "s": symbol, "t": t, "p": str(p), "q": str(q),
                       "b": 88, "a": 50, "T": BASE_MS + offset, "m": t % 2 == 0, "M": True}, separators=(",", ":"))


def envelope(msg):
    return '{"trade":' + msg + "}"


def records_df(spark, lines):
    rows = [("f1", i + 1, LANDED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["trade_records"])


@pytest.fixture()
def fixture_records(spark):
    return records_df(spark, [envelope(message(*t)) for t in TRADES])


def candle_rows(df):
    return sorted((r.time.strftime("%H:%M"), r.open, r.close, r.high, r.low) for r in df.collect())


def test_documented_and_as_written_minutes(spark, fixture_records):
    trades = parse_trades(fixture_records)
    assert candle_rows(C.candles(trades, "minute")) == [
        ("00:00", 100, 103, 105, 95), ("00:01", 104, 104, 104, 104), ("00:03", 104, 104, 104, 104)]
    assert candle_rows(C.candles(trades, "minute", "as_written")) == [
        ("00:00", 102, 101, 105, 95), ("00:01", 104, 104, 104, 104), ("00:03", 104, 104, 104, 104)]


def test_floor_rounding(spark, fixture_records):
    trades = parse_trades(fixture_records, rounding="floor")
    assert candle_rows(C.candles(trades, "minute")) == [("00:00", 100, 104, 105, 95), ("00:03", 104, 104, 104, 104)]


def test_volume_and_totals(spark, fixture_records):
    trades = parse_trades(fixture_records)
    vol = {r.time.strftime("%H:%M"): r.volume for r in R.volume(trades, "minute").collect()}
    assert vol == {"00:00": 8, "00:01": 1, "00:03": 3}
    g = R.stats_24h_global(trades, dt.datetime(2024, 1, 2)).collect()[0]
    assert (g.trades, g.volume, g.totalprice) == (8, 12, 1221)


def test_minute_candles_roll_up_to_hours(spark, fixture_records):
    trades = parse_trades(fixture_records)
    hour = C.candles(trades, "hour").collect()[0]
    minutes = sorted(C.candles(trades, "minute").collect(), key=lambda r: r.time)
    assert hour.open == minutes[0].open and hour.close == minutes[-1].close


def test_ties_take_highest_price(spark):
    # Made-up duplicate deliveries of one trade id with different prices.
    lines = [envelope(message(1, 0, 10, 1)), envelope(message(1, 0, 12, 1)), envelope(message(2, 1000, 11, 1))]
    trades = parse_trades(records_df(spark, lines))
    assert candle_rows(C.candles(trades, "minute")) == [("00:00", 12, 11, 12, 10)]


def test_back_to_back_envelopes_split(spark):
    line = "".join(envelope(message(i, i * 10, 100, 1)) for i in (1, 2, 3))
    split = split_landed_records(records_df(spark, [line])).orderBy("envelope_no").collect()
    assert [r.envelope_no for r in split] == [1, 2, 3]
    assert all(r.pieces == 3 for r in split)
    assert "".join(r.raw for r in split) == line


def test_quarantine_reasons_and_law(spark):
    good = envelope(message(1, 0, 100, 1))
    lines = [
        good,
        None,
        "",
        "ping",
        '{"trade":"text"}',
        '{"trade":{}}',
        envelope(message(2, 0, 100, 1)).replace('"T":1704067200000', '"T":null'),
        envelope(message(3, 0, 100, 1)).replace('"p":"100"', '"p":"-"'),
        envelope(message(4, 0, 100, 1)).replace('"T":1704067200000', '"T":"1704067200000"'),
        envelope(message(5, 0, 100, 1))[:60],
        envelope(message(6, 0, 100, 1)).replace('"t":6', '"t":"6"').replace('"p":"100"', '"p":100.5'),
    ]
    recs = records_df(spark, lines)
    trades = parse_trades(recs)
    assert sorted(r.trade_id for r in trades.collect()) == [1, 6]
    reasons = sorted((r.line_no, r.reason) for r in quarantine_bad_records(recs).collect())
    assert reasons == [(2, "empty"), (3, "empty"), (4, "not_json"), (5, "not_json"), (6, "missing_id"),
                       (7, "missing_time"), (8, "missing_price"), (9, "missing_time"), (10, "not_json")]
    non_empty = quarantine_bad_records(recs).where("raw is not null").count()
    assert trades.count() + non_empty == split_landed_records(recs).count()


def test_trade_fields(spark):
    row = parse_trades(records_df(spark, [envelope(message(7, 59600, 104, 1))])).collect()[0]
    assert row.trade_time == dt.datetime(2024, 1, 1, 0, 1, 0)
    assert row.trade_time_ms == BASE_MS + 59600
    assert row.event_time == dt.datetime(2024, 1, 1, 0, 1, 0)
    assert (row.symbol, row.price, row.quantity, row.dollar, row.market_maker) == ("BNBBTC", 104, 1, 104, False)
    assert (row.buyer_order_id, row.seller_order_id, row.event_type) == (88, 50, "trade")


def test_trailing_window_includes_boundary(spark):
    line = envelope(message(1, 0, 100, 1))
    trades = parse_trades(records_df(spark, [line]))
    assert R.stats_24h(trades, dt.datetime(2024, 1, 2)).count() == 1
    assert R.stats_24h(trades, dt.datetime(2024, 1, 2, 0, 0, 1)).count() == 0
    empty = R.stats_24h_global(trades, dt.datetime(2024, 3, 1)).collect()
    assert len(empty) == 1 and empty[0].trades == 0 and empty[0].volume is None


def test_chunks_of_twelve(spark):
    rows = [("S", i + 1, dt.datetime(2024, 1, 1, 0, i), 1.0, 1.0, 1.0, 1.0) for i in range(12)]
    latest = spark.createDataFrame(rows, "symbol string, seq int, time timestamp_ntz, open double, high double, low double, close double")
    sizes = sorted((r.chunk_no, r.size) for r in C.chunk_sequences(latest, 5).collect())
    assert sizes == [(0, 5), (1, 5), (2, 2)]


def test_repartitioning_changes_nothing(spark, fixture_records):
    a = sorted(C.candles(parse_trades(fixture_records), "minute").collect())
    b = sorted(C.candles(parse_trades(fixture_records.repartition(5)), "minute").collect())
    assert a == b
