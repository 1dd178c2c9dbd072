"""Stored tables that jobs add to and read again, on saved responses made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketlens.plans import current, ingest, market
from marketlens.sources.tables import read_table

from .helpers import BARS_DDL, PAYLOADS_DDL, POSTS_DDL, bar, hours, write_tables

DAY = 86_400
INDICATORS_DDL = "series string, entity string, ts timestamp, source string, value double, unit string, frequency string, fetched_at timestamp"
NEWS_DDL = "url string, ts timestamp, source string, title string, description string, symbol string, sentiment_score double, fetched_at timestamp"
QUOTES_DDL = ("symbol string, option_type string, expiration date, strike double, last_price double, implied_vol double, "
              "open_interest bigint, volume bigint, fetched_at timestamp, seq bigint")


def saved(source, body, seq, entity="AAAAA"):
    return (source, entity, hours(seq), seq, body if isinstance(body, str) else json.dumps(body))


def quote(kind, strike, held, seq=0):
    return ("AAAAA", kind, dt.date(2024, 6, 1), strike, 1.0, None, held, 1, hours(0), seq)


@pytest.fixture()
def base(spark):
    jan1 = 1_704_067_200
    bodies = [
        saved("bars_records", {"results": [{"t": jan1 * 1000, "c": 30.0, "v": 1}, {"t": (jan1 + DAY) * 1000, "c": 33.0, "v": 1}]}, 1),
        saved("coin_series", {"prices": [[jan1 * 1000, 7.0]]}, 2, "btc"),
        saved("newswire", {"articles": [{"url": "u1", "title": "old"}, {"url": "u2", "title": "new"}]}, 3),
        saved("ticker_chat", {"symbol": {"symbol": "AAAAA"}, "messages": [{"id": "5", "body": "hello there"}, {"id": "6", "body": "hello again"}]}, 4),
        saved("macro_records", {"name": "GDP", "data": [{"date": "2024-01-01", "value": "5"}, {"date": "2024-04-01", "value": "6"}]}, 5),
        saved("option_chain", {"symbol": "AAAAA", "expiration": "2024-06-01", "calls": [{"strike": 10, "openInterest": 4}], "puts": []}, 6),
        saved("gas_daily", {"rows": [{"day": "2024-01-01", "avg_gas_gwei": 3}]}, 7, "q1"),
        saved("social", '{"id": "1", "text"', 8),
    ]
    return write_tables(spark, {
        "payloads": spark.createDataFrame(bodies, PAYLOADS_DDL),
        "feed_payloads": spark.createDataFrame([saved("eod_prices", "<html>", 1)], PAYLOADS_DDL),
        "bars": spark.createDataFrame([bar(0, 10.0, source="a", resolution="1d"), bar(3, 99.0, source="a"), bar(24, 11.0, source="a"), bar(25, 12.0, source="b")], BARS_DDL),
        "posts": spark.createDataFrame([("ticker_chat", "5", "u", None, hours(0), hours(0), 0, "x", *[None] * 7)], POSTS_DDL),
        "news": spark.createDataFrame([("u1", hours(0), "s", "t", None, None, None, hours(0))], NEWS_DDL),
        "indicators": spark.createDataFrame([("GDP", "global", hours(0), "macro_records", 1.0, "", "", hours(0))], INDICATORS_DDL),
        "option_quotes": spark.createDataFrame([quote("call", 10.0, 100), quote("call", 12.0, 5), quote("put", 14.0, 2), quote("put", 9.0, 8)], QUOTES_DDL),
    })


def test_refresh_reports_and_later_jobs_read_what_was_stored(spark, base):
    expected = {"gas_prices": (0, 1), "posts": (1, 1), "news": (1, 1), "indicators": (1, 1), "bars": (4, 3), "option_quotes": (4, 0)}
    assert {r.table_name: (r.stored, r.added) for r in current.store_refresh(spark, base).collect()} == expected
    assert market.moving_average(spark, base).count() == 4
    spark.conf.set("marketlens.tables", "current")
    try:
        means = {(r.symbol, r.source, r.ts): r.ma for r in market.moving_average(spark, base).collect()}
        assert len(means) == 7 and means["AAAAA", "bars_records", hours(24)] == 31.5
        tables = {name: read_table(spark, base, name) for name in expected}
        files = {name: sorted(table.inputFiles()) for name, table in tables.items()}
        assert {name: table.count() for name, table in tables.items()} == {name: a + b for name, (a, b) in expected.items()}
        assert {r.value for r in tables["indicators"].collect()} == {1.0, 6.0}
        assert tables["option_quotes"].where("strike = 10 and open_interest = 4").count() == 1
        current.store_refresh(spark, base).collect()
        assert {name: sorted(read_table(spark, base, name).inputFiles()) for name in expected} == files
    finally:
        spark.conf.unset("marketlens.tables")


def test_price_consensus(spark, base):
    """Of one vendor's bars on a day the daily one counts; days with one and several vendors."""
    found = {(r.symbol, r.day.day): (r.sources, r.close, r.low_close, r.high_close, r.spread, r.change) for r in current.price_consensus(spark, base).collect()}
    assert found == {("AAAAA", 1): (2, 20.0, 10.0, 30.0, 1.0, None), ("AAAAA", 2): (3, 12.0, 11.0, 33.0, pytest.approx(22 / 12), pytest.approx(-0.4)),
                     ("BTC-USD", 1): (1, 7.0, 7.0, 7.0, 0.0, None)}


def test_option_positioning_equals_direct_payments(spark, base):
    contracts = {("call", 10.0): 4, ("call", 12.0): 5, ("put", 14.0): 2, ("put", 9.0): 8}
    paid = {p: sum(n * max(0, p - s if kind == "call" else s - p) for (kind, s), n in contracts.items()) for _, p in contracts}
    best = min(paid, key=lambda p: (paid[p], p))
    assert [tuple(r)[2:] for r in current.option_positioning(spark, base).collect()] == [(9, 10, 10 / 9, best)]


def test_numeric_fields(spark):
    """Numbers and booleans only; the last value of a repeated key; nothing from lists or broken bodies."""
    bodies = ['{"price": 1, "price": 2.5, "open": true, "name": "7", "deep": {"x": 1}, "none": null}', "[1, 2]", '{"a": 1', '{"deep": {"k": 1, "k": 2}}']
    folder = write_tables(spark, {"payloads": spark.createDataFrame([saved("quote", body, i) for i, body in enumerate(bodies)], PAYLOADS_DDL)})
    assert {r.series: r.value for r in ingest.numeric_fields(spark, folder).collect()} == {"AAAAA_price": 2.5, "AAAAA_open": 1.0}
