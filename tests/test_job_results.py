"""Results of alert, cleaning, chat, landing and term jobs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from marketlens.plans import ingest, ops, social

from .helpers import PAYLOADS_DDL, POSTS_DDL, hours, write_tables


def post(pid, text, seq, source="microblog"):
    return (source, pid, "u", None, hours(seq), hours(seq), seq, text, None, None, None, None, None, None, None)


def posts_folder(spark, *rows, payloads=()):
    return write_tables(spark, {"posts": spark.createDataFrame(list(rows), POSTS_DDL), "payloads": spark.createDataFrame(list(payloads), PAYLOADS_DDL)})


def test_alerts_for_each_true_rule(spark):
    calls = [("a", hours(0), 1000.0, 200), ("a", hours(1), 1000.5, 429), ("b", hours(2), None, 500), ("b", hours(2), 5.0, None), (None, hours(3), 9.0, 499)]
    folder = write_tables(spark, {"api_calls": spark.createDataFrame(calls, "api_name string, ts timestamp, latency_ms double, status int")})
    found = ops.alert_rules(spark, folder).collect()
    micros = lambda h: int((hours(h) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert sorted((r.id, r.type, r.title, r.severity, r.message, r.ts, r.metadata["api_name"]) for r in found) == [
        (f"{rule}_{micros(h)}", rule, rule, "medium", "rule triggered", hours(h), api)
        for rule, h, api in (("rate_limited", 1, "a"), ("server_error", 2, "b"), ("slow", 1, "a"))]


def test_cleaning_drops_missing_text_before_choosing_a_row(spark):
    folder = posts_folder(
        spark, post("1", None, 0), post("1", " Second fetch \n", 1), post("1", "third fetch", 2), post("2", "  12345\t", 3), post("2", "long enough", 4),
        post("3", "In  ner \U0001f680", 5), post(None, "no id, first", 7), post(None, "no id, later", 8), post("4", "\U0001f680" * 5, 9))
    assert sorted((r.seq, r.id, r.text) for r in social.clean_posts(spark, folder).collect()) == [
        (1, "1", "Second fetch"), (5, "3", "In  ner \U0001f680"), (7, None, "no id, first")]


def test_term_counts_with_cut_offs(spark):
    texts = ["The red fox", "red fox, red", "a red and fox", "Blue_1 whale x", "blue_1 WHALE", "red"]
    rows = [post(str(i), t, i) for i, t in enumerate(texts)] + [post("0", "whale whale", 50), post(None, "red fox", 51), post("99", None, 52)]
    found = {r.term: (r.df, r["count"]) for r in social.term_counts(spark, posts_folder(spark, *rows)).collect()}
    assert found == {"red": (4, 5), "fox": (3, 3), "red fox": (3, 3), "blue_1": (2, 2), "whale": (2, 2), "blue_1 whale": (2, 2)}


def test_chat_messages_keep_the_first_arrival(spark):
    def message(number, body, **more):
        return {"id": number, "body": body, "created_at": "2024-03-01T10:00:00Z", "user": {"username": "ann"}, **more}

    def response(seq, *messages):
        return ("ticker_chat", "AAAAA", hours(seq), seq, json.dumps({"symbol": {"symbol": "AAAAA"}, "messages": messages}))

    saved = [
        response(2, message(1, "later arrival")), response(1, message(1, "\n first arrival "), message(1, "same response"), message(2, " 1234 ")),
        response(3, message(3, "12345", likes={"total": 4}, conversation={"id": 77})), ("ticker_chat", "AAAAA", hours(4), 4, "{broken"),
    ]
    folder = posts_folder(spark, post("3", "stored", 0, source="ticker_chat"), payloads=saved)
    found = ingest.ticker_message_ingest(spark, folder).collect()
    assert sorted((r.id, r.channel, r.username, r.created_at, r.text, r.likes, r.conversation_id) for r in found) == [
        ("1", "AAAAA", "ann", dt.datetime(2024, 3, 1, 10), "first arrival", 0, "0"), ("3", "AAAAA", "ann", dt.datetime(2024, 3, 1, 10), "12345", 4, "77")]


def test_landed_rows_keep_every_key_and_repeats(spark):
    body = json.dumps({"rows": [{"day": "2024-03-01", "odd": None, "n": 1.5}, {"x": {"y": [1, 2]}}, {"x": {"y": [1, 2]}}]})
    saved = ("gas_daily", "query7", hours(1), 1, body)
    found = ingest.raw_result_landing(spark, posts_folder(spark, payloads=[saved, saved, ("gas_daily", "query8", hours(2), 2, "no json")])).collect()
    landed = sorted((r.query_id, r.ingested_at, r.seq, json.dumps(json.loads(r.data), sort_keys=True)) for r in found)
    assert landed == sorted(("query7", hours(1), 1, json.dumps(row, sort_keys=True)) for row in json.loads(body)["rows"])
