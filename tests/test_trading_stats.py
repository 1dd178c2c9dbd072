"""Trades, P&L, k-means stability and per-series statistics against direct computations."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketlens.operators import trading as td

from .helpers import BARS_DDL, bar


def test_intrabar_trades_earn_fifteen(spark):
    rows = [bar(i, c, open_=o) for i, (o, c) in enumerate([(100.0, 105.0), (105.0, 110.0), (110.0, 115.0)])]
    b = spark.createDataFrame(rows, BARS_DDL)
    trades = td.intrabar_trades(td.baseline_signals(b))
    summary = td.trade_summary(trades, b, 1000.0).collect()[0]
    assert (summary.trades, summary.profit, summary.final_capital) == (3, 15.0, 1015.0)


def test_positions_close_on_signal_or_series_end(spark):
    rows = [bar(i, c) for i, c in enumerate([10.0, 12.0, 11.0, 15.0, 16.0])]
    acts = ["buy", "sell", "close", "buy", None]
    b = spark.createDataFrame(rows, BARS_DDL).withColumn(
        "action", F.element_at(F.array(*[F.lit(a) for a in acts]), F.hour("ts") + 1))
    out = sorted((r.side, r.entry_price, r.exit_price, r.pnl) for r in td.position_trades(b).collect())
    assert out == [("long", 10.0, 11.0, 1.0), ("long", 15.0, 16.0, 1.0), ("short", 12.0, 11.0, 1.0)]


def test_bracket_exit_stop_wins_ties_and_untouched_stay_open(spark):
    rows = [bar(0, 100.0, high=100.0, low=100.0), bar(1, 100.0, high=111.0, low=94.0), bar(2, 100.0, high=None, low=None)]
    b = spark.createDataFrame(rows, BARS_DDL).withColumn("side", F.when(F.hour("ts") == 0, "long")).withColumn(
        "size", F.lit(10.0)).withColumn("entry_price", F.col("close")).withColumn(
        "stop_loss", F.lit(95.0)).withColumn("take_profit", F.lit(110.0))
    r = td.bracket_exits(b).collect()[0]
    assert (r.exit_reason, r.exit_price) == ("stop", 95.0)
    assert r.pnl == pytest.approx((95.0 - 100.0) * 10 - 0.001 * 10 * 195.0)
    b2 = b.withColumn("side", F.when(F.hour("ts") == 2, "short"))
    r2 = td.bracket_exits(b2).collect()[0]
    assert (r2.exit_time, r2.pnl) == (None, 0.0)


def stable(points: np.ndarray, labels: np.ndarray) -> bool:
    ks = sorted(set(labels))
    means = {k: points[labels == k].mean(axis=0) for k in ks}
    for p, lab in zip(points, labels):
        own = np.sum((p - means[lab]) ** 2)
        if any(np.sum((p - m) ** 2) < own * (1 - 1e-6) - 1e-12 for m in means.values()):
            return False
    return ks == list(range(len(ks)))


def brute_kendall(x, y):
    conc = disc = tx = ty = 0
    for i, j in itertools.combinations(range(len(x)), 2):
        dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
        if dx == 0 and dy == 0:
            continue
        if dx == 0:
            tx += 1
        elif dy == 0:
            ty += 1
        elif dx == dy:
            conc += 1
        else:
            disc += 1
    return (conc - disc) / math.sqrt((conc + disc + tx) * (conc + disc + ty))


def test_first_touch_equals_a_direct_scan():
    rng = np.random.default_rng(5)
    for n in (1, 2, 3, 8, 37, 200):
        mid = 100 + rng.normal(size=n).cumsum()
        high, low = mid + rng.random(n), mid - rng.random(n)
        high[rng.random(n) < 0.1], low[rng.random(n) < 0.1] = np.nan, np.nan
        start = rng.integers(1, n + 1, 300)
        above, below = 100 + rng.integers(0, 12, 300), 100.0 - rng.integers(0, 12, 300)
        with np.errstate(invalid="ignore"):
            scan = [next((j for j in range(s, n) if high[j] == high[j] and low[j] == low[j] and (high[j] >= a or low[j] <= b)), -1)
                    for s, a, b in zip(start, above, below)]
        assert td.first_touch(high, low, start, above, below).tolist() == scan
