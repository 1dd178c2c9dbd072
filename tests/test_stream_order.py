"""Streams whose files arrive out of order, on rows made up for the tests."""

from __future__ import annotations

import pandas as pd

from marketlens.streaming.bars import advance
from marketlens.streaming.posts import first_arrivals, merge_batch

from .helpers import POSTS_DDL, hours, write_tables


def test_the_lowest_seq_of_a_post_wins_across_batches(spark):
    def batch(seq, text):
        return spark.createDataFrame([("forum", "a", "u", None, hours(0), hours(0), seq, text, 1, 1, 1, None, None, None, None)], POSTS_DDL)

    root = write_tables(spark, {})
    for i, (seq, text) in enumerate([(10, "second"), (5, "first"), (7, "between")]):
        merge_batch(batch(seq, text), i, f"{root}/store", f"{root}/rejects")
    assert [(r.seq, r.text) for r in first_arrivals(spark, f"{root}/store").collect()] == [(5, "first")]


def test_a_bar_overtaken_by_a_later_delivery_still_has_a_row():
    def bars(seq):
        return pd.DataFrame([dict(seq=seq, symbol="A", resolution="1h", source="v", ts=pd.Timestamp(hours(seq)), close=1.0, volume=1.0, social_score=None)])

    first, state = advance(bars(10), (None, None, [], []))
    second, after = advance(bars(5), state)
    assert [(r["seq"], r["late"]) for r in first + second] == [(10, False), (5, True)]
    assert after == state
