"""Building small tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

BARS_DDL = ("symbol string, ts timestamp, resolution string, source string, open double, high double, low double, "
            "close double, volume double, asset_type string, social_score double, fetched_at timestamp, seq bigint")
TRANSFERS_DDL = ("tx_hash string, ts timestamp, block bigint, chain string, token string, src string, dst string, "
                 "amount_raw string, decimals int, amount double, gas_used double, approvals struct<suspicious:boolean>, "
                 "source string, fetched_at timestamp")
POSTS_DDL = ("source string, id string, username string, channel string, created_at timestamp, fetched_at timestamp, "
             "seq bigint, text string, likes bigint, reposts bigint, replies bigint, media array<string>, "
             "conversation_id string, sentiment_label string, sentiment_score double")
PAYLOADS_DDL = "source string, entity string, fetched_at timestamp, seq bigint, body string"

T0 = dt.datetime(2024, 1, 1)


def hours(i: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=i)


def bar(i, close, volume=100.0, social=None, symbol="AAAAA", seq=None, high=None, low=None, open_=None,
        resolution="1h", source="vendor_a"):
    """A bar at hour ``i`` of a series."""
    return (symbol, hours(i), resolution, source, open_, high, low, close, volume, "stock", social, hours(i),
            seq if seq is not None else i)


def write_tables(spark, tables: dict) -> str:
    """Write ``{name: DataFrame}`` as ``{folder}/{name}.parquet`` in a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
