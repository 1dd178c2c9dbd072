"""Sketched reach, prices as of a time, and holder profiles on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlens.operators.graph import approximate_reach, exact_reach, hop_reach
from marketlens.plans.market import with_ratings
from marketlens.plans.social import png_sizes
from marketlens.plans.wallets import price_at

from .helpers import BARS_DDL, bar, hours


def test_sketched_reach_on_a_chain_a_cycle_and_a_star(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x"), ("x", "x")] + [("hub", f"leaf{i}") for i in range(2000)]
    got = {r.node: (r.reach, r.depth) for r in approximate_reach(spark.createDataFrame(edges, "src string, dst string"), 2).collect()}
    assert [got[n] for n in ("a", "b", "c", "d", "x", "y")] == [(2, 2), (2, 2), (1, 1), (0, 0), (1, 1), (1, 1)]
    assert abs(got["hub"][0] - 2000) < 200 and got["hub"][1] == 1


def test_counted_reach_equals_listed_reach(spark):
    rng = random.Random(5)
    edges = [(g, f"w{int(n * rng.random() ** 2)}", f"w{rng.randrange(n)}") for g, n, m in (("big", 300, 500), ("small", 20, 25)) for _ in range(m)]
    edges = spark.createDataFrame(edges + [("big", None, "w1"), ("big", "w2", "w2")], "token string, src string, dst string")
    seeds = edges.select("token", F.col("dst").alias("node")).distinct()
    listed = hop_reach(edges, seeds.withColumnRenamed("node", "seed"), 3, ["token"]).groupBy("token", "seed").agg(F.max("hops").alias("depth"), F.count("*") - 1)
    want = {tuple(r) for r in listed.collect()}
    # With so little work a task, many tasks share the large graph.
    for work in (4e10, 3e4):
        got = exact_reach(edges, seeds, 3, ["token"], 100, work).select("token", "node", "depth", "reach").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_reach_through_a_hub_is_counted_without_listing_pairs(spark):
    n = 20_000
    edges = spark.range(n).select(F.explode(F.array(F.struct(F.concat(F.lit("in"), "id").alias("src"), F.lit("hub").alias("dst")),
                                                    F.struct(F.lit("hub").alias("src"), F.concat(F.lit("out"), "id").alias("dst")))).alias("e")).select("e.*")
    nodes = edges.select(F.col("src").alias("node")).distinct()
    # 400 million pairs.
    got = {tuple(r) for r in exact_reach(edges, nodes, 2).groupBy("reach", "depth").count().collect()}
    assert got == {(n + 1, 2, n), (n, 1, 1)}


def test_price_at_takes_the_latest_one_however_old(spark):
    prices = spark.createDataFrame([(hours(1), 5.0), (hours(1) + dt.timedelta(minutes=30), 6.0), (hours(9), 7.0)], "ts timestamp, price double")
    times = [hours(0), hours(1), hours(1) + dt.timedelta(minutes=29), hours(2), hours(8), hours(9), hours(500)]
    got = price_at(spark.createDataFrame([(t,) for t in times], "ts timestamp"), prices)
    assert [r.price for r in got.orderBy("ts").collect()] == [None, 5.0, 5.0, 6.0, 6.0, 7.0, 7.0]


def test_a_rating_holds_until_the_next(spark):
    b = spark.createDataFrame([bar(i, 1.0) for i in range(5)], BARS_DDL)
    ratings = spark.createDataFrame([("AAAAA", hours(1), "Buy", hours(1)), ("AAAAA", hours(1), "Hold", hours(2)), ("AAAAA", hours(2), None, hours(2)),
                                     ("AAAAA", hours(3), "Sell", hours(3)), ("BBBBB", hours(0), "Buy", hours(0))],
                                    "symbol string, ts timestamp, rating string, fetched_at timestamp")
    assert [r.rating for r in with_ratings(b, ratings).orderBy("ts").collect()] == [None, "Hold", "Hold", "Sell", "Sell"]


def test_png_sizes(spark):
    start, end = bytes.fromhex("89504E470D0A1A0A0000000D49484452"), bytes.fromhex("0000000049454E44AE426082")
    whole = start + (640).to_bytes(4, "big") + (480).to_bytes(4, "big") + b"data" + end
    made = [("whole", whole), ("cut", whole[:-1]), ("text", b"<html>"), ("empty", b""), ("null", None)]
    images = spark.createDataFrame([(u, hours(0), c) for u, c in made], "url string, fetched_at timestamp, content binary")
    assert {r.url: (r.width, r.height) for r in png_sizes(images).collect()} == {
        "whole": (640, 480), "cut": (None, None), "text": (None, None), "empty": (None, None), "null": (None, None)}
