"""Post scoring, embeddings, search and moderation on small hand-built posts (made up for the tests)."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.operators.merge import merge_keep_first, merge_keep_last
from marketlens.operators.sentiment import classify
from marketlens.plans import social

from .helpers import POSTS_DDL, hours, write_tables


def post(pid, text, seq, label=None, score=None, likes=None, reposts=None, replies=None, source="microblog"):
    return (source, pid, "u", None, hours(seq), hours(seq), seq, text, likes, reposts, replies, None, None, label, score)


LOW, MIXED, ENGAGING, HYPE = "Negative/Low Engagement", "Controversial/Mixed", "Engaging/Neutral", "Hype/Positive Impact"
VIBE_CASES = [
    # A score at a limit has the label below it.
    (None, None, 600, None, None, 3.0, LOW), (None, None, 601, None, None, 3.005, MIXED),
    (None, None, None, 500, None, 5.0, MIXED), (None, None, 1, 500, None, 5.005, ENGAGING),
    (None, None, None, None, 1400, 7.0, ENGAGING), (None, None, None, None, 1401, 7.005, HYPE),
    # One negative count is enough, and leaves the score as it is.
    ("POSITIVE", 0.75, -1, 1000, 1, 10.0, LOW), ("POSITIVE", 0.75, 1000, -1, 2, 8.75, LOW), ("POSITIVE", 0.75, 1000, 0, -250, 7.5, LOW),
    # Labels count as written; scores stay within 0 and 10.
    ("positive", 0.75, 800, 0, 0, 4.0, MIXED), ("Negative", 0.75, 800, 0, 0, 4.0, MIXED), ("NEGATIVE", 0.25, 1250, 0, 0, 5.0, MIXED),
    ("NEGATIVE", 0.75, 10, 0, 0, 0.0, LOW), ("POSITIVE", None, 9000, 0, 0, 10.0, HYPE),
]


def test_vibe_scores(spark):
    rows = [post(str(i), "x", i, lab, s, lk, rp, rl) for i, (lab, s, lk, rp, rl, _, _) in enumerate(VIBE_CASES)]
    folder = write_tables(spark, {"posts": spark.createDataFrame(rows, POSTS_DDL)})
    got = {r.id: (r.vibe_score, r.vibe_label) for r in social.vibe_scores(spark, folder).collect()}
    for i, case in enumerate(VIBE_CASES):
        assert got[str(i)][0] == pytest.approx(case[5]) and got[str(i)][1] == case[6]


def test_lexicon_counts_each_word_once_as_substring(spark):
    df = spark.createDataFrame([("Bullish, good good badge",), (None,), ("BEAR crash",)], "text string")
    assert [r.s for r in df.select(tx.lexicon_score(F.col("text")).alias("s")).collect()] == [1, 0, -2]


def py_embedding(text):
    counts = [0.0] * 64
    for tok in (text or "").lower().split():
        counts[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 64] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [c / norm for c in counts] if norm else counts


def test_hashed_embedding_matches_python(spark):
    texts = ["Moon PUMP moon", "  spaced\tout\nline  ", "", None, "ünïcode 🚀 text", "a b"]
    df = spark.createDataFrame([(x,) for x in texts], "text string")
    got = [r.e for r in df.select(tx.hashed_embedding(F.col("text")).alias("e")).collect()]
    for text, vec in zip(texts, got):
        assert vec == pytest.approx(py_embedding(text))


def test_strip_matches_python(spark):
    texts = [" \t hi there \n", "　wide　", "x", "   "]
    df = spark.createDataFrame([(x,) for x in texts], "text string")
    assert [r.s for r in df.select(tx.strip_ws(F.col("text")).alias("s")).collect()] == [x.strip() for x in texts]


def test_substring_search_first_k_by_arrival(spark):
    rows = [post(str(i), f"{'MOON' if i % 2 else 'sun'} {i}", 100 - i) for i in range(12)] + [post(None, "moon", 0)]
    folder = write_tables(spark, {"posts": spark.createDataFrame(rows, POSTS_DDL)})
    out = social.substring_search(spark, folder, "moon", 3).orderBy("rank").collect()
    assert [(r.rank, r.seq) for r in out] == [(1, 89), (2, 91), (3, 93)]


def test_reviews_change_only_approval_and_latest_wins(spark):
    posts = [post("1", "a", 1), post("t3_x_y", "b", 2, source="forum"), post("3", "c", 3)]
    reviews = [("approve_1", hours(1), "r"), ("deny_1", hours(1), "r"), ("approve_t3_x_y", hours(2), "r"),
               ("deny_t3_x_y", hours(1), "r"), ("Approve_3", hours(1), "r"), ("approve", hours(1), "r")]
    folder = write_tables(spark, {"posts": spark.createDataFrame(posts, POSTS_DDL),
                                  "reviews": spark.createDataFrame(reviews, "decision string, decided_at timestamp, reviewer string")})
    got = {r.id: r.approved for r in social.apply_reviews(spark, folder).collect()}
    assert got == {"1": False, "t3_x_y": True, "3": False}
    assert social.review_queue(spark, folder).count() == 0


def test_keyed_merges(spark):
    stored = spark.createDataFrame([("a", 1, 0)], "k string, v int, seq int")
    batch = spark.createDataFrame([("a", 2, 1), ("b", 3, 2), ("b", 4, 3)], "k string, v int, seq int")
    first = merge_keep_first(stored, batch, ["k"])
    assert sorted((r.k, r.v) for r in stored.unionByName(first).collect()) == [("a", 1), ("b", 3)]
    last = merge_keep_last(stored, batch, ["k"], "seq")
    assert sorted((r.k, r.v) for r in last.collect()) == [("a", 2), ("b", 4)]


def test_failing_model_gives_fallback_for_that_row_only(spark):
    def factory():
        def model(texts):
            if any("boom" in t for t in texts):
                raise RuntimeError("model failure made up for the test")
            return [("POSITIVE", 0.9) for _ in texts]

        return model

    df = spark.createDataFrame([("fine",), ("boom here",), ("also fine",)], "text string")
    out = df.select("text", classify(F.col("text"), factory).alias("s")).collect()
    assert {r.text: (r.s.label, r.s.score) for r in out} == {
        "fine": ("POSITIVE", 0.9), "boom here": ("NEUTRAL", 0.0), "also fine": ("POSITIVE", 0.9)}


def test_archive_round_trip_keeps_everything(spark, sf0001):
    src = spark.read.parquet(f"{sf0001}/posts.parquet")
    back = social.archive_restore(spark, sf0001)
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
