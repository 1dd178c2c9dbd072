"""Streams stopped and restarted on the same folder equal the batch rule over the whole input."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import events as ev
from marketlens.operators import features as ft
from marketlens.operators.bars import prepare_bars
from marketlens.plans import social
from marketlens.streaming.bars import live_bar_features
from marketlens.streaming.posts import stream_post_ingest
from marketlens.streaming.repair import bar_features, live_feature_repair


def split_into(spark, df, name, parts, order="seq"):
    """Write ``df`` as ``parts`` files ``{name}-NNN.parquet`` in ``order`` (one arrival batch per file)."""
    folder = tempfile.mkdtemp(prefix="stream-in-")
    pdf = df.toPandas().sort_values(order, kind="stable", na_position="last").reset_index(drop=True)
    for i, chunk in enumerate(np.array_split(np.arange(len(pdf)), parts)):
        tmp = tempfile.mkdtemp(prefix="stream-part-")
        spark.createDataFrame(pdf.iloc[chunk], df.schema).coalesce(1).write.mode("overwrite").parquet(tmp + "/t")
        part = next(f for f in os.listdir(tmp + "/t") if f.endswith(".parquet"))
        shutil.copy(os.path.join(tmp, "t", part), os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder


def stage(src_folder, dst_folder, names):
    for n in names:
        os.symlink(os.path.join(src_folder, n), os.path.join(dst_folder, n))


def test_post_stream_resumes_without_loss_or_duplicates(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    parts = split_into(spark, posts, "posts", 4)
    live = tempfile.mkdtemp(prefix="stream-live-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    names = sorted(os.listdir(parts))
    stage(parts, live, names[:2])
    stream_post_ingest(spark, live, state, max_files=1)
    stage(parts, live, names[2:])
    out = stream_post_ingest(spark, live, state, max_files=1)
    expected = social.prepare_posts(posts).select(*out.columns)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def batch_live_features(bars_df):
    """The live-feature rule stated over the whole table at once (a direct pandas computation)."""
    pdf = bars_df.toPandas().drop_duplicates("seq").sort_values("seq", kind="stable")
    rows = []
    for _, g in pdf.groupby(["symbol", "resolution", "source"], sort=False):
        max_ts = None
        closes, vols = [], []
        for r in g.itertuples(index=False):
            row = {"seq": r.seq, "late": False, "volatility_60": None, "momentum": None, "volume_z": None}
            if pd.isna(r.close):
                rows.append(row)
                continue
            if max_ts is not None and r.ts <= max_ts:
                row["late"] = True
                rows.append(row)
                continue
            max_ts = r.ts
            closes.append(r.close)
            vols.append(None if pd.isna(r.volume) else r.volume)
            if len(closes) >= 60:
                row["volatility_60"] = float(np.std(closes[-60:], ddof=1))
            if len(closes) >= 2:
                row["momentum"] = closes[-1] - closes[-2]
            w = [v for v in vols[-20:] if v is not None]
            if vols[-1] is not None and len(w) >= 2 and np.std(w, ddof=1) > 0:
                row["volume_z"] = (vols[-1] - np.mean(w)) / np.std(w, ddof=1)
            rows.append(row)
    return {r["seq"]: r for r in rows}


def test_live_bar_features_equal_the_rule_after_a_restart(spark, sf001):
    bars = spark.read.parquet(f"{sf001}/bars.parquet")
    parts = split_into(spark, bars, "bars", 3)
    live = tempfile.mkdtemp(prefix="stream-live-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    names = sorted(os.listdir(parts))
    stage(parts, live, names[:1])
    live_bar_features(spark, live, state, max_files=1)
    stage(parts, live, names[1:])
    out = {r.seq: r for r in live_bar_features(spark, live, state, max_files=1).collect()}
    expected = batch_live_features(bars)
    assert set(out) == set(expected)
    for seq, e in expected.items():
        g = out[seq]
        assert g.late == e["late"]
        for c in ("volatility_60", "momentum", "volume_z"):
            assert (g[c] is None) == (e[c] is None) and (e[c] is None or g[c] == pytest.approx(e[c])), (seq, c)


def test_live_features_match_batch_windows_without_late_rows(spark, sf001):
    from pyspark.sql import Window

    b = prepare_bars(spark.read.parquet(f"{sf001}/bars.parquet"))
    # Deliveries numbered in time order, so no bar arrives after a later one of its series.
    b = b.withColumn("seq", F.row_number().over(Window.orderBy("ts", "symbol", "resolution", "source")).cast("bigint"))
    batch = ev.volume_sentiment_events(ft.momentum(ft.rolling_volatility(b, 60, out="volatility_60")))
    folder = tempfile.mkdtemp(prefix="stream-in-")
    b.write.parquet(os.path.join(folder, "bars.parquet"))
    live = live_bar_features(spark, folder)
    assert live.where(F.col("late")).count() == 0
    joined = live.alias("l").join(batch.alias("b"), "seq")
    bad = joined.where(~F.col("l.event_flag").eqNullSafe(F.col("b.event_flag")) |
                       (F.abs(F.coalesce(F.col("l.volume_z"), F.lit(0.0)) - F.coalesce(F.col("b.volume_z"), F.lit(0.0))) > 1e-9))
    assert joined.count() == b.count() and bad.count() == 0


def test_repaired_features_equal_the_batch_rule(spark, sf001):
    """Three series with late, revised and vanished bars, in parts, with a stop between."""
    bars = spark.read.parquet(f"{sf001}/bars.parquet")
    few = [r.symbol for r in bars.groupBy("symbol").count().orderBy("count", "symbol").limit(3).collect()]
    bars = bars.where(F.col("symbol").isin(few))
    last = bars.agg(F.max("seq")).first()[0]
    some = bars.where("close is not null").orderBy("ts", "seq").limit(2)
    vanished = some.withColumn("close", F.lit(None).cast("double")).withColumn("seq", F.col("seq") + last + 1)
    bars = spark.createDataFrame(bars.union(vanished).collect(), bars.schema)
    parts = split_into(spark, bars, "bars", 4)
    live, state = tempfile.mkdtemp(prefix="stream-live-"), tempfile.mkdtemp(prefix="stream-state-")
    names = sorted(os.listdir(parts))
    for some in (names[:2], names[2:]):
        stage(parts, live, some)
        found = live_feature_repair(spark, live, state, max_files=1)
    key = ["symbol", "resolution", "source", "ts"]
    flags = live_bar_features(spark, live, state + "/live").where("event_flag is not null").select(*key, "event_flag").toPandas().set_index(key)["event_flag"].to_dict()
    expected = {tuple(r[:4]): tuple(r[4:]) for r in bar_features(prepare_bars(bars)).collect()}
    rows = found.collect()
    assert {tuple(r[:4]) for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        want = expected[tuple(r[:4])]
        assert [r.volatility_60, r.momentum, r.volume_z] == [w if w is None else pytest.approx(w, abs=1e-9) for w in want[:3]]
        live_flag = flags.get((*r[:3], pd.Timestamp(r.ts)))
        assert (r.event_flag, r.live_flag, r.corrected) == (want[3], live_flag, live_flag != want[3])
