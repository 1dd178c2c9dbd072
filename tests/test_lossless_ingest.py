"""Payload bodies, times and review decisions that must not be lost; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from marketlens.functions.times import iso_time
from marketlens.plans.social import with_approval
from marketlens.sources.payloads import is_valid_json


def test_json_with_a_repeated_key_is_valid(spark):
    bodies = ['{"a": 1, "a": 2}', '{"a": {"b": 1, "b": 2}}', '{"error": "x"}', "[1, 2]", '{"a": 1', '{"a": 1, "a": 2', '{"a": 1, "a": 2} tail', "", "<html>", None, "{'a': 1}"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string").select("i", is_valid_json(F.col("body")).alias("ok"))
    assert {r.i for r in rows.collect() if r.ok} == {0, 1, 2, 3}


def test_iso_times_in_all_common_forms(spark):
    at = datetime(2024, 1, 2, 3, 4)
    texts = {"2024-01-02T03:04Z": at, "2024-01-02T05:04:00+0200": at, "2024-01-02T03:04:00.123456789Z": at.replace(microsecond=123456), "2024-01-02 03:04": at, "03:04": None, "n/a": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.date_format(iso_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at"))
    assert {r.t: r.at for r in frame.collect()} == {t: v and v.strftime("%Y-%m-%d %H:%M:%S.%f") for t, v in texts.items()}


def test_reviewed_posts_keep_every_row(spark):
    posts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, seq int")
    decisions = spark.createDataFrame([("a", True)], "id string, approved boolean")
    assert sorted((r.seq, r.approved) for r in with_approval(posts, decisions).collect()) == [(1, True), (2, True), (3, False), (4, False)]
