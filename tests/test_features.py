"""Series features and flags on small hand-built series, including repeated and revised deliveries."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import events as ev
from marketlens.operators import features as ft
from marketlens.operators.bars import prepare_bars

from .helpers import BARS_DDL, bar


def series(spark, closes, **kw):
    return spark.createDataFrame([bar(i, c, **kw) for i, c in enumerate(closes)], BARS_DDL)


def col(df, name):
    return [r[name] for r in df.orderBy("ts").collect()]


def test_prepare_keeps_latest_revision_and_drops_null_close(spark):
    rows = [bar(0, 10.0, seq=1), bar(0, 10.0, seq=1), bar(0, 11.0, seq=5),  # exact copy, then a revision
            bar(1, 12.0, seq=2), bar(1, None, seq=7),                      # latest delivery lost its close
            bar(2, 13.0, seq=3)]
    out = prepare_bars(spark.createDataFrame(rows, BARS_DDL))
    assert [(r.close, r.seq) for r in out.orderBy("ts").collect()] == [(11.0, 5), (13.0, 3)]


def test_moving_average_short_frames_and_nonpositive_window(spark):
    df = series(spark, [1.0, 2.0, 3.0, 4.0])
    assert col(ft.moving_average(df, 3), "ma") == [1.0, 1.5, 2.0, 3.0]
    assert ft.moving_average(df, 0).count() == 0


def test_rolling_volatility_needs_a_full_frame(spark):
    df = series(spark, [float(i % 7) for i in range(61)])
    vals = col(ft.rolling_volatility(df, 60), "volatility")
    assert vals[:59] == [None] * 59
    assert vals[59] == pytest.approx(np.std([i % 7 for i in range(60)], ddof=1))


def test_pct_change_rules(spark):
    assert col(ft.pct_change(series(spark, [0.0, 0.0, 2.0, 3.0])), "ret") == [0.0, 0.0, None, 0.5]


def test_cumulative_return_turns_null_after_null_return(spark):
    df = ft.cumulative_return(ft.pct_change(series(spark, [1.0, 2.0, 0.0, 3.0, 6.0])))
    assert col(df, "cum_return") == [0.0, 1.0, -1.0, None, None]


def test_zscore_of_constant_volume_is_null_and_flag_normal(spark):
    df = ev.volume_sentiment_events(spark.createDataFrame([bar(i, 1.0, 50.0, 0.95) for i in range(5)], BARS_DDL))
    assert col(df, "volume_z") == [None] * 5
    assert set(col(df, "event_flag")) == {"normal"}


def test_volume_surge_with_extreme_sentiment_is_a_big_event(spark):
    vols = [10.0, 11.0, 9.0, 10.0, 11.0, 9.0, 10.0, 100.0]
    df = ev.volume_sentiment_events(spark.createDataFrame([bar(i, 1.0, v, -0.9) for i, v in enumerate(vols)], BARS_DDL))
    flags = col(df, "event_flag")
    assert flags[-1] == "big_event" and flags[:-1] == ["normal"] * 7


def test_change_runs(spark):
    rows = [bar(i, 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, BARS_DDL).withColumn(
        "label", F.element_at(F.array(*[F.lit(x) for x in "aaba"]), F.hour("ts") + 1))
    assert col(ft.change_runs(df, "label"), "run") == [1, 1, 2, 3]


def test_range_events_exact_percentile(spark):
    rows = [bar(i, 1.0, high=h, low=0.0) for i, h in enumerate([1.0, 2.0, 3.0, 10.0])]
    df = ev.range_events(spark.createDataFrame(rows, BARS_DDL))
    assert col(df, "event_flag") == ["normal", "normal", "normal", "big_event"]


def test_detect_spikes_population_deviation(spark):
    rows = [bar(i, 1.0, v) for i, v in enumerate([0.0] * 9 + [10.0])]
    out = ev.detect_spikes(spark.createDataFrame(rows, BARS_DDL)).collect()
    assert [(r.position, r.z) for r in out] == [(9, pytest.approx(3.0))]


def brute_rsi(close, n=14):
    out = [None] * len(close)
    if len(close) <= n:
        return out
    gains = [max(close[t] - close[t - 1], 0) for t in range(1, len(close))]
    losses = [max(close[t - 1] - close[t], 0) for t in range(1, len(close))]
    g, lo = sum(gains[:n]) / n, sum(losses[:n]) / n
    for t in range(n, len(close)):
        if t > n:
            g = (g * (n - 1) + gains[t - 1]) / n
            lo = (lo * (n - 1) + losses[t - 1]) / n
        out[t] = 0.0 if g + lo == 0 else 100 * g / (g + lo)
    return out


def brute_macd(close):
    m = len(close)
    line, sig = [None] * m, [None] * m
    if m < 34:
        return line, sig
    slow = sum(close[:26]) / 26
    fast = sum(close[14:26]) / 12
    raw = [fast - slow]
    for t in range(26, m):
        slow = 2 / 27 * close[t] + (1 - 2 / 27) * slow
        fast = 2 / 13 * close[t] + (1 - 2 / 13) * fast
        raw.append(fast - slow)
    s = sum(raw[:9]) / 9
    for t in range(33, m):
        if t > 33:
            s = 0.2 * raw[t - 25] + 0.8 * s
        line[t], sig[t] = raw[t - 25], s
    return line, sig
