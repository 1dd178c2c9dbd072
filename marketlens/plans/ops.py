"""Operational jobs: vendor API usage, alerts, order-book depth and option quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.alerts import evaluate_rules
from ..operators.bars import keep_one
from ..sources.tables import read_table


def is_error():
    """A rate-limited (429) or server-error (5xx) call."""
    return (F.col("status") == 429) | (F.col("status") >= 500)


def api_usage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Calls, error calls (429 or 5xx) and credits (NULL as 0) per vendor API."""
    calls = read_table(spark, base, "api_calls", ["api_name", "status", "credits"])
    return calls.groupBy("api_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(is_error(), 1)).alias("errors"),
        F.sum(F.coalesce(F.col("credits"), F.lit(0.0))).alias("credits"),
    )


def latest_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Latest latency reading per API; on equal times the largest latency."""
    calls = read_table(spark, base, "api_calls", ["api_name", "ts", "latency_ms"])
    return calls.groupBy("api_name").agg(F.max_by(F.struct("ts", "latency_ms"), F.struct("ts", "latency_ms")).alias("l")) \
        .select("api_name", "l.ts", "l.latency_ms")


def default_rules():
    """The standard API-call rules, plus one that cannot be evaluated and is skipped."""
    return [
        ("slow", F.col("latency_ms") > 1000),
        ("rate_limited", F.col("status") == 429),
        ("server_error", F.col("status") >= 500),
        ("broken", F.col("no_such_metric") > 0),
    ]


def alert_rules(spark: SparkSession, base: str, rules=None) -> DataFrame:
    """One alert per API call and true rule; a rule that fails to evaluate is logged and skipped."""
    calls = read_table(spark, base, "api_calls")
    return evaluate_rules(calls, rules or default_rules(), metadata=["api_name"])


def budget_alerts(spark: SparkSession, base: str, budget: float = 49.0, threshold: float = 0.8) -> DataFrame:
    """Months whose used credits exceed ``threshold`` of the monthly budget."""
    calls = read_table(spark, base, "api_calls", ["ts", "credits"])
    monthly = calls.groupBy(F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.sum(F.coalesce(F.col("credits"), F.lit(0.0))).alias("used"))
    return monthly.withColumn("ratio", F.col("used") / F.lit(float(budget))).where(F.col("ratio") > threshold)


def book_depth(spark: SparkSession, base: str) -> DataFrame:
    """Total bid and ask size of each distinct order-book snapshot, and its level count."""
    books = read_table(spark, base, "order_books").dropDuplicates()

    def side(c):
        return F.aggregate(F.col(c), F.lit(0.0), lambda acc, lvl: acc + F.coalesce(F.get(lvl, 1), F.lit(0.0)))

    return books.select("exchange", "symbol", "ts", side("bids").alias("bid_size"), side("asks").alias("ask_size"),
                        (F.size("bids") + F.size("asks")).cast("int").alias("levels"))


def latest_option_quotes(spark: SparkSession, base: str) -> DataFrame:
    """The latest delivered quote of every option contract, as delivered."""
    q = read_table(spark, base, "option_quotes")
    return keep_one(q, ["symbol", "option_type", "expiration", "strike"], "seq", "max").select(*q.columns)


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

API_USAGE_COUNTS_SQL = """
SELECT api_name, count(*) AS calls, count(*) FILTER (WHERE status = 429 OR status >= 500) AS errors,
       sum(coalesce(credits, 0.0)) AS credits
FROM api_calls GROUP BY api_name"""

LATEST_METRICS_SQL = """
SELECT api_name, max(ts) AS ts, arg_max(latency_ms, (ts, latency_ms)) AS latency_ms FROM api_calls GROUP BY api_name"""

BUDGET_ALERTS_SQL = """
SELECT month, used, used / 49.0 AS ratio
FROM (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, sum(coalesce(credits, 0.0)) AS used
      FROM api_calls GROUP BY 1)
WHERE used / 49.0 > 0.8"""

BOOK_DEPTH_SQL = """
SELECT exchange, symbol, ts,
       coalesce(list_sum(list_transform(bids, lambda l: coalesce(l[2], 0.0))), 0.0) AS bid_size,
       coalesce(list_sum(list_transform(asks, lambda l: coalesce(l[2], 0.0))), 0.0) AS ask_size,
       CAST(len(bids) + len(asks) AS INTEGER) AS levels
FROM (SELECT DISTINCT * FROM order_books)"""

LATEST_OPTION_QUOTES_SQL = """
SELECT symbol, option_type, expiration, strike, last_price, implied_vol, open_interest, volume, fetched_at, seq
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, option_type, expiration, strike ORDER BY seq DESC) AS rn
      FROM option_quotes)
WHERE rn = 1"""
