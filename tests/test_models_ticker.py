"""LSTM numerics, the training/forecast operators, and batch ticker operators against brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from tradeloom.functions.rounding import round_half_away
from tradeloom.operators.ticker import running_totals, tick_direction

T0 = dt.datetime(2024, 1, 1)


def sine_sequences():
    t = np.linspace(0, 20, 400)
    series = np.stack([0.5 + 0.3 * np.sin(t + k * 0.1) for k in range(4)], axis=1)
    return series, [series[i : i + 5] for i in range(0, 400, 5)]


def trades_frame(spark):
    # Made-up trades over three hours and two symbols, with a repeated row and ties.
    rows = []
    rng = np.random.default_rng(4)
    for i in range(300):
        sym = "A" if i % 3 else "B"
        ts = T0 + dt.timedelta(seconds=int(i * 40))
        rows.append((sym, i, ts, float(round(rng.uniform(1, 3), 3)), float(rng.uniform(0, 2)) if i % 17 else None))
    rows.append(rows[10])
    rows = [r + (r[3] * r[4] if r[4] is not None else None,) for r in rows]
    pdf = pd.DataFrame(rows, columns=["symbol", "trade_id", "trade_time", "price", "quantity", "dollar"])
    schema = "symbol string, trade_id long, trade_time timestamp_ntz, price double, quantity double, dollar double"
    return spark.createDataFrame(rows, schema), pdf


def sql_running_sum(values) -> np.ndarray:
    """Running sum where NULL adds nothing and the sum is NULL until a value arrives."""
    out, acc = [], None
    for v in values:
        if v is not None and v == v:
            acc = v if acc is None else acc + v
        out.append(np.nan if acc is None else acc)
    return np.array(out)


def test_running_totals_match_sequential(spark):
    df, pdf = trades_frame(spark)
    got = running_totals(df).toPandas().sort_values(["symbol", "trade_time", "trade_id", "trade_count"])
    for sym, g in pdf.sort_values(["trade_time", "trade_id", "price"], kind="mergesort").groupby("symbol"):
        mine = got[got.symbol == sym]
        assert list(mine.trade_count) == list(range(1, len(g) + 1))
        assert np.allclose(mine.total_quantity.to_numpy(dtype=float), sql_running_sum(g.quantity), equal_nan=True)
        assert np.allclose(mine.total_notional.to_numpy(dtype=float), sql_running_sum(g.dollar), equal_nan=True)
    by_parts = running_totals(df, partitions=5).toPandas().sort_values(["symbol", "trade_time", "trade_id", "trade_count"])
    assert np.allclose(by_parts.total_notional.to_numpy(dtype=float), got.total_notional.to_numpy(dtype=float), equal_nan=True)


def test_tick_direction_matches_sequential(spark):
    df, pdf = trades_frame(spark)
    got = tick_direction(df).toPandas()
    for sym, g in pdf.sort_values(["trade_time", "trade_id", "price"], kind="mergesort").groupby("symbol"):
        prev = [0.0] + [round_half_away(p, 2) for p in g.price.iloc[:-1]]
        mine = got[got.symbol == sym].sort_values(["trade_time", "trade_id"], kind="mergesort")
        expect = sorted((t, pp, "down" if pp > p else "up") for t, p, pp in zip(g.trade_id, g.price, prev))
        assert sorted(zip(mine.trade_id, mine.prev_price, mine.direction)) == expect
