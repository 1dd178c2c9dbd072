"""What plans over large tables do: read only the columns and rows a job needs, parse a text once, shuffle keys once."""

from __future__ import annotations

import re

import pytest
from marketlens.plans import  market, social, wallets
from marketlens.sources.store import without_keys


def scans(df, table: str) -> list[str]:
    """The plan's descriptions of its Parquet scans of ``table``."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("extended"))
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


def columns_read(df, table: str) -> set[str]:
    return {name for line in scans(df, table) for name in re.findall(r"(\w+)#\d+", line.split("FileScan parquet")[1].split("]")[0])}


@pytest.mark.parametrize("job, table, unread", [
    (wallets.wallet_net_flow, "transfers", {"approvals", "block", "gas_used"}),
    (wallets.transfer_edges, "transfers", {"approvals", "block", "gas_used"}),
    (wallets.portfolio_share, "holdings", {"metadata"}),
    (wallets.top_holders, "holdings", {"metadata"}),
    (market.symbol_news_sentiment, "bars", {"open", "high", "low", "volume", "social_score"}),
    (social.term_counts, "posts", {"username", "media", "likes"}),
])
def test_unneeded_columns_are_not_read(spark, sf0001, job, table, unread):
    read = columns_read(job(spark, sf0001), table)
    assert read and not read & unread


def test_held_keys_are_shuffled_once(spark):
    rows = spark.createDataFrame([(None, 1.0, "a"), ("x", None, "b"), ("x", 2.0, "c"), (None, None, "d"), ("y", 0.0, "e")], "k string, n double, v string")
    held = spark.createDataFrame([("x", None), ("x", None), (None, None), ("y", -0.0)], "k string, n double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {r.v for r in without_keys(rows, held, ["k", "n"]).collect()} == {"a", "c"}
        plan = without_keys(rows.drop("n"), held, ["k"])._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
