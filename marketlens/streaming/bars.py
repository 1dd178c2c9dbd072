"""Live bar features: volatility, momentum, volume z-score and the event flag as bars arrive.

Each series keeps a small state (last sequence number and bar time, the last
59 closes and 19 volumes) in Spark's state store, so memory per series is
constant however long the feed runs.  A delivery whose time is not after the
series' last bar, or that arrives after a later delivery, is late: it gets a
row with ``late`` true and no features, and the batch job repairs such bars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.bars import keep_one
from .common import job_folders, run_available, table_stream

BARS_SCHEMA = ("symbol string, ts timestamp, resolution string, source string, open double, high double, low double, "
               "close double, volume double, asset_type string, social_score double, fetched_at timestamp, seq bigint")
OUT_SCHEMA = ("seq long, symbol string, resolution string, source string, ts timestamp, late boolean, "
              "volatility_60 double, momentum double, volume_z double, event_flag string")
STATE_SCHEMA = "max_seq long, max_ts long, closes array<double>, volumes array<double>"


def _sd(values: list) -> float | None:
    v = np.array([x for x in values if x is not None and not np.isnan(x)], dtype=float)
    return float(v.std(ddof=1)) if len(v) >= 2 else None


def advance(rows: pd.DataFrame, state: tuple, vol_n: int = 60, z_n: int = 20, z: float = 2.0,
            sentiment: float = 0.8) -> tuple[list[dict], tuple]:
    """Process one series' deliveries in ``seq`` order against its state; returns output rows and the new state."""
    max_seq, max_ts, closes, volumes = state
    out = []
    rows = rows.drop_duplicates("seq").sort_values("seq", kind="stable")
    for r in rows.itertuples(index=False):
        seq = int(r.seq)
        overtaken = max_seq is not None and seq <= max_seq
        max_seq = max_seq if overtaken else seq
        ts_us = int(pd.Timestamp(r.ts).value // 1000)
        base = {"seq": seq, "symbol": r.symbol, "resolution": r.resolution, "source": r.source, "ts": r.ts,
                "late": False, "volatility_60": None, "momentum": None, "volume_z": None, "event_flag": None}
        close = None if pd.isna(r.close) else float(r.close)
        if close is None:
            out.append(base)
            continue
        if overtaken or max_ts is not None and ts_us <= max_ts:
            base["late"] = True
            out.append(base)
            continue
        max_ts = ts_us
        volume = None if pd.isna(r.volume) else float(r.volume)
        window_c = closes + [close]
        window_v = volumes + [volume]
        base["volatility_60"] = _sd(window_c) if len(window_c) >= vol_n else None
        base["momentum"] = close - closes[-1] if closes else None
        sd = _sd(window_v)
        vals = [x for x in window_v if x is not None]
        if volume is not None and sd not in (None, 0.0):
            base["volume_z"] = (volume - float(np.mean(vals))) / sd
        social = None if pd.isna(r.social_score) else float(r.social_score)
        big = base["volume_z"] is not None and base["volume_z"] > z and social is not None and abs(social) > sentiment
        base["event_flag"] = "big_event" if big else "normal"
        closes = window_c[-(vol_n - 1):]
        volumes = window_v[-(z_n - 1):]
        out.append(base)
    return out, (max_seq, max_ts, closes, volumes)


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        max_seq, max_ts, closes, volumes = state.get
        current = (max_seq, max_ts, list(closes or []), list(volumes or []))
    else:
        current = (None, None, [], [])
    rows = pd.concat(list(batches), ignore_index=True)
    out, (max_seq, max_ts, closes, volumes) = advance(rows, current)
    state.update((max_seq, max_ts, closes, volumes))
    cols = [c.split()[0] for c in OUT_SCHEMA.split(", ")]
    yield pd.DataFrame(out, columns=cols)


def live_bar_features(spark: SparkSession, base: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream ``bars`` through per-series state and append one feature row per delivery to a features table.

    Returns one row per ``seq`` of the features table: of a delivery landed
    again in a later batch, the first row.  Rerun on the same ``folder``, the
    job resumes from its checkpoint; the file sink commits each batch once.
    """
    root = job_folders(spark, "live_bar_features", folder)
    stream = table_stream(spark, base, "bars", BARS_SCHEMA, max_files)
    feats = stream.groupBy("symbol", "resolution", "source").applyInPandasWithState(
        _update, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    run_available(feats.writeStream.format("parquet").option("path", f"{root}/features")
                  .option("checkpointLocation", f"{root}/checkpoint").outputMode("append"))
    feats = spark.read.schema(OUT_SCHEMA).parquet(f"{root}/features")
    return keep_one(feats, ["seq"], ["late", "ts"], "min").select(*feats.columns)
