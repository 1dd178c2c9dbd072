"""Jobs over landed and newly ingested rows together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.payloads import is_valid_json, unique_payloads
from ..sources.store import TABLES, add_to_table, refresh_table
from ..sources.tables import landed_table, path_matches
from . import feeds, ingest
from .market import bars


def social_posts(spark: SparkSession, base: str) -> DataFrame:
    """Stores the social responses' posts and returns all of them, stored before or not."""
    ingest.social_post_ingest(spark, base)
    return ingest.social_post_rows(ingest.payloads(spark, base))


FEEDING_JOBS = {
    "gas_prices": [ingest.gas_price_ingest],
    "posts": [ingest.ticker_message_ingest, feeds.forum_post_ingest, social_posts],
    "news": [ingest.news_ingest],
    "indicators": [ingest.indicator_ingest, feeds.rate_series_ingest, feeds.table_series_ingest, feeds.sdmx_ingest, feeds.snapshot_metric_ingest],
    "bars": [ingest.bar_ingest, feeds.vendor_bar_ingest],
    "option_quotes": [ingest.option_chain_ingest],
}
"""The jobs that read saved responses into each stored table."""


def store_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Run all ingest jobs, write each table's next version and report what it gained.

    ``stored`` counts the landed table's keys, ``added`` those that only saved
    responses have.  Responses that are not valid JSON go to the quarantine table.
    """
    refused = unique_payloads(feeds.feed_payloads(spark, base)).where(~is_valid_json(F.col("body"))).select("source", "entity", "fetched_at", "seq")
    add_to_table(refused, base, "quarantine", "feed_payloads", ["seq"])
    ingest.payload_rejects(spark, base)
    reports = []
    for table, jobs in FEEDING_JOBS.items():
        key = list(TABLES[table].key)
        given = " and ".join(f"{k} is not null" for k in key)
        keys = reduce(DataFrame.union, [job(spark, base).select(*key) for job in jobs]).withColumn("held", F.lit(0))
        if path_matches(spark, f"{base.rstrip('/')}/{table}.parquet"):
            keys = landed_table(spark, base, table).select(*key, F.lit(1).alias("held")).union(keys)
        held = keys.where(given).groupBy(*key).agg(F.max("held").alias("held"))
        counts = held.agg(F.count_if(F.col("held") == 1).alias("stored"), F.count_if(F.col("held") == 0).alias("added"))
        reports.append(counts.select(F.lit(table).alias("table_name"), "stored", "added", (F.col("stored") + F.col("added")).alias("total")))
        refresh_table(spark, base, table)
    return reduce(DataFrame.union, reports)


def price_consensus(spark: SparkSession, base: str) -> DataFrame:
    """One close per symbol and day from all vendors, how far they disagree, and its change since the day before.

    A vendor's daily bars count before its finer ones, and what was ingested from
    saved responses before what was landed.
    """
    vendor = feeds.vendor_bar_ingest(spark, base).select("symbol", "source", "ts", "close")
    ingested = ingest.bar_ingest(spark, base).select("symbol", "source", "ts", "close").union(vendor).where("close is not null")
    none = F.lit(None)
    rows = bars(spark, base, "close").select("symbol", "source", "ts", "close", F.lit(0).alias("fresh"), (F.col("resolution") == "1d").alias("daily"), "seq").unionByName(
        ingested.select("*", F.lit(1).alias("fresh"), none.cast("boolean").alias("daily"), none.cast("bigint").alias("seq")))
    symbol = F.upper("symbol")
    rows = rows.withColumn("symbol", F.when(F.col("source") == "coin_series", F.concat(symbol, F.lit("-USD"))).otherwise(symbol))
    per_source = rows.groupBy("symbol", F.to_date("ts").alias("day"), "source").agg(F.max_by("close", F.struct("fresh", "daily", "ts", "seq", "close")).alias("close"))
    days = per_source.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("sources"), F.median("close").alias("close"), F.min("close").alias("low_close"), F.max("close").alias("high_close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return days.select("*", F.try_divide(F.col("high_close") - F.col("low_close"), "close").alias("spread"), (F.try_divide(F.col("close"), before) - 1).alias("change"))


def option_positioning(spark: SparkSession, base: str) -> DataFrame:
    """Open interest of calls and puts per symbol and expiry, and the strike at which holders are paid least.

    What all contracts pay at a strike follows from running sums of open interest
    and of open interest times strike, so strikes are never paired with each other.
    """
    quotes = ingest.option_chain_ingest(spark, base).select("symbol", "expiration", "strike", "option_type", F.coalesce("open_interest", F.lit(0)).alias("held"))
    calls, puts = F.when(F.col("option_type") == "call", F.col("held")).otherwise(0), F.when(F.col("option_type") == "put", F.col("held")).otherwise(0)
    # Exact sums, so that equal payments tie.
    exact = F.col("strike").cast("decimal(20,6)")
    strikes = quotes.groupBy("symbol", "expiration", "strike").agg(F.sum(calls).alias("calls"), F.sum(puts).alias("puts")).withColumn("exact", exact)
    expiry = Window.partitionBy("symbol", "expiration").orderBy("strike")
    below, above = expiry.rowsBetween(Window.unboundedPreceding, -1), expiry.rowsBetween(1, Window.unboundedFollowing)

    def total(value, rows):
        return F.coalesce(F.sum(value).over(rows), F.lit(0))

    paid = (F.col("exact") * total(F.col("calls"), below) - total(F.col("calls") * F.col("exact"), below)
            + total(F.col("puts") * F.col("exact"), above) - F.col("exact") * total(F.col("puts"), above))
    out = strikes.withColumn("paid", paid).groupBy("symbol", "expiration").agg(
        F.sum("calls").alias("call_interest"), F.sum("puts").alias("put_interest"), F.min_by("strike", F.struct("paid", "strike")).alias("max_pain"))
    return out.select("symbol", "expiration", "call_interest", "put_interest", F.try_divide("put_interest", "call_interest").alias("put_call"), "max_pain")
