"""Studies that join several tables: do events, authors and wallets see prices coming?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.bars import SERIES, series_window
from ..operators.events import BIG
from ..sources.tables import read_table
from . import market, wallets
from .news import first_articles
from .social import posts


def news_bars(b: DataFrame, articles: DataFrame) -> DataFrame:
    """The first bar at or after each article's time, in every series of its symbol; each bar once.

    Articles are put among the bars of a series: a bar counts when an article comes just before it.
    """
    series = b.select(*SERIES).distinct().withColumn("tag", F.regexp_replace("symbol", "-USD$", ""))
    marks = series.join(articles.select(F.col("symbol").alias("tag"), "ts").distinct(), "tag").select(*SERIES, "ts", F.lit(0).alias("is_bar"))
    both = b.select(*SERIES, "ts", F.lit(1).alias("is_bar")).union(marks)
    before = F.lag("is_bar").over(Window.partitionBy(*SERIES).orderBy("ts", "is_bar"))
    return both.withColumn("before", before).where("is_bar = 1 and before = 0").select(*SERIES, "ts")


def event_study(spark: SparkSession, base: str, horizons: tuple[int, ...] = (1, 5, 20), strong: float = 0.5) -> DataFrame:
    """Mean return some bars after each kind of event, against that after any bar of the same resolution."""
    b = market.bars(spark, base, "close")
    news = first_articles(read_table(spark, base, "news", ["url", "fetched_at", "source", "ts", "symbol", "sentiment_score"]))
    events = {
        "volume_sentiment": market.volume_sentiment_events(spark, base),
        "indicator": market.indicator_events(spark, base).where(F.col("event_flag") == BIG),
        "range": market.range_events(spark, base).where(F.col("event_flag") == BIG),
        "news": news_bars(b, news.where(F.abs("sentiment_score") > strong)),
    }
    later = F.array(*[F.struct(F.lit(h).alias("horizon"), (F.try_divide(F.lead("close", h).over(series_window()), "close") - 1).alias("return")) for h in horizons])
    returns = b.select(*SERIES, "ts", later.alias("later")).select(*SERIES, "ts", F.explode("later").alias("r")).select(*SERIES, "ts", "r.*")
    found = reduce(DataFrame.union, [rows.select(F.lit(name).alias("event"), *SERIES, "ts") for name, rows in events.items()])
    after = returns.join(found, [*SERIES, "ts"]).groupBy("event", "resolution", "horizon").agg(
        F.count("return").alias("events"), F.avg("return").alias("mean_return"), F.avg((F.col("return") > 0).cast("int")).alias("up_share"))
    every = returns.groupBy("resolution", "horizon").agg(F.avg("return").alias("baseline"))
    every = every.select(F.explode(F.array(*map(F.lit, events))).alias("event"), "*")
    return every.join(after, ["event", "resolution", "horizon"], "left").select(
        "event", "resolution", "horizon", F.coalesce("events", F.lit(0)).alias("events"), "mean_return", "up_share", "baseline")


def author_track_record(spark: SparkSession, base: str) -> DataFrame:
    """How often each author's bullish and bearish posts on a symbol came true on its next trading day."""
    closes = market.symbol_day_panel(spark, base).where("close is not null").select("symbol", "day", "close")
    series = Window.partitionBy("symbol").orderBy("day")
    closes = closes.select("*", F.lead("close").over(series).alias("later"), F.lead("day").over(series).alias("until")).where("until is not null")
    # The move that a post of each day, trading day or not, calls.
    moves = closes.select("symbol", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), (F.try_divide("later", "close") - 1).alias("move"))
    p = posts(spark, base, "username", "channel", "created_at", "text", "sentiment_label").where(F.col("sentiment_label").isin("POSITIVE", "NEGATIVE"))
    words = F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\$([A-Za-z0-9]+)")), F.upper)
    channel = F.when(F.col("source") == "ticker_chat", F.regexp_replace("channel", "-USD$", ""))
    named = F.explode(F.array_distinct(F.array_compact(F.concat(F.array(channel), words))))
    calls = p.select("source", "username", F.to_date("created_at").alias("day"), "sentiment_label", named.alias("symbol")).join(moves.where("move is not null"), ["symbol", "day"])
    gain = F.when(F.col("sentiment_label") == "POSITIVE", F.col("move")).otherwise(-F.col("move"))
    return calls.withColumn("gain", gain).groupBy("source", "username").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("gain") > 0).alias("hits"), F.count_distinct("symbol").alias("symbols"), F.avg("gain").alias("mean_gain"))


def token_prices(holdings: DataFrame) -> DataFrame:
    """Daily median price of each (chain, token) that wallets' balances imply: price, the next price's day, the latest price."""
    priced = holdings.where("kind = 'token' and amount > 0 and usd_value is not null").distinct()
    prices = priced.groupBy("chain", "token", F.to_date("fetched_at").alias("day")).agg(F.median(F.col("usd_value") / F.col("amount")).alias("price"))
    series = Window.partitionBy("chain", "token").orderBy("day")
    latest = F.last("price").over(series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return prices.select("*", F.lead("day").over(series).alias("until"), (F.row_number().over(series) == 1).alias("first"), latest.alias("latest"))


def smart_wallets(spark: SparkSession, base: str) -> DataFrame:
    """What each wallet moved and gained on its transfers, at the prices that wallets' holdings imply.

    A token without a price on a day has its last earlier one, or its first.
    """
    t = wallets.prepared_transfers(spark, base).where("amount is not null").withColumn("day", F.to_date("ts"))
    prices = token_prices(read_table(spark, base, "holdings"))
    span = t.agg(F.min("day").alias("low"), F.max("day").alias("high")).first()
    low, high = F.lit(span.low).cast("date"), F.lit(span.high).cast("date")
    start = F.when(F.col("first"), F.least("day", low)).otherwise(F.col("day"))
    end = F.coalesce(F.date_sub("until", 1), F.greatest("day", high))
    daily = prices.select("chain", "token", F.explode(F.sequence(start, end)).alias("day"), "price", "latest")
    valued = t.join(daily, ["chain", "token", "day"]).withColumn("gain", F.col("amount") * (F.col("latest") - F.col("price")))
    sides = valued.select("chain", "token", "src", "dst", "gain", (F.col("amount") * F.col("price")).alias("value"),
                          F.explode(F.array_distinct(F.array_compact(F.array("src", "dst")))).alias("wallet"))
    own = F.when(F.col("src").eqNullSafe(F.col("dst")), 0.0).when(F.col("wallet") == F.col("dst"), F.col("gain")).otherwise(-F.col("gain"))
    per_token = sides.groupBy("wallet", "chain", "token").agg(F.count(F.lit(1)).alias("transfers"), F.sum("value").alias("volume"), F.sum(own).alias("profit"))
    return per_token.groupBy("wallet").agg(F.count(F.lit(1)).alias("tokens"), F.sum("transfers").alias("transfers"), F.sum("volume").alias("volume"), F.sum("profit").alias("profit"))


def wallet_balance_history(spark: SparkSession, base: str) -> DataFrame:
    """Each wallet's total value, number of assets and largest share on every day that a balance of it was fetched.

    A position keeps its latest row until a later day shows it again.
    """
    position = ["wallet", "chain", "token", "kind"]
    h = read_table(spark, base, "holdings", [*position, "amount", "usd_value", "fetched_at"]).withColumn("day", F.to_date("fetched_at"))
    latest = h.groupBy(*position, "day").agg(F.max(F.struct("fetched_at", "usd_value", "amount")).alias("row"))
    until = F.lead("day").over(Window.partitionBy(*position).orderBy("day"))
    held = latest.select("wallet", "day", until.alias("until"), F.coalesce("row.usd_value", F.lit(0.0)).alias("usd"), (F.col("row.amount") > 0).alias("owned"))
    days = h.groupBy("wallet").agg(F.collect_set("day").alias("days"))
    shown = F.filter("days", lambda d: (d >= F.col("day")) & (F.col("until").isNull() | (d < F.col("until"))))
    by_day = held.join(days, "wallet").select("wallet", F.explode(shown).alias("day"), "usd", "owned").groupBy("wallet", "day").agg(
        F.sum("usd").alias("value"), F.count_if("owned").alias("assets"), F.max("usd").alias("largest"))
    return by_day.select("wallet", "day", "value", "assets", F.try_divide("largest", "value").alias("top_share"))


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

EVENT_STUDY_SQL = market.PREPARED_BARS_SQL + f""",
returns AS (
  SELECT symbol, resolution, source, ts, horizon, lead(close, horizon) OVER (PARTITION BY symbol, resolution, source, horizon ORDER BY ts) / nullif(close, 0) - 1 AS ret
  FROM prepared, (VALUES (1), (5), (20)) AS h(horizon)),
articles AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, source, ts) AS rn FROM news) WHERE rn = 1 AND abs(sentiment_score) > 0.5),
events AS (
  SELECT 'volume_sentiment' AS event, symbol, resolution, source, ts FROM ({market.VOLUME_SENTIMENT_EVENTS_SQL})
  UNION ALL SELECT 'indicator', symbol, resolution, source, ts FROM ({market.INDICATOR_EVENTS_SQL}) WHERE event_flag = 'big_event'
  UNION ALL SELECT 'range', symbol, resolution, source, ts FROM ({market.RANGE_EVENTS_SQL}) WHERE event_flag = 'big_event'
  UNION ALL SELECT DISTINCT 'news', symbol, resolution, source, ts FROM (
    SELECT p.symbol, p.resolution, p.source, min(p.ts) AS ts
    FROM articles a JOIN prepared p ON regexp_replace(p.symbol, '-USD$', '') = a.symbol AND p.ts >= a.ts GROUP BY a.url, p.symbol, p.resolution, p.source)),
kinds AS (SELECT unnest(['volume_sentiment', 'indicator', 'range', 'news']) AS event),
baselines AS (SELECT resolution, horizon, avg(ret) AS baseline FROM returns GROUP BY ALL),
found AS (SELECT event, resolution, horizon, count(ret) AS events, avg(ret) AS mean_return, avg(CASE WHEN ret > 0 THEN 1.0 WHEN ret <= 0 THEN 0.0 END) AS up_share
          FROM events JOIN returns USING (symbol, resolution, source, ts) GROUP BY ALL)
SELECT event, resolution, horizon, coalesce(events, 0) AS events, mean_return, up_share, baseline
FROM kinds CROSS JOIN baselines LEFT JOIN found USING (event, resolution, horizon)"""

AUTHOR_TRACK_RECORD_SQL = f"""
WITH panel AS ({market.SYMBOL_DAY_PANEL_SQL}),
closes AS (SELECT symbol, day, close FROM panel WHERE close IS NOT NULL),
first_posts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY seq) AS rn FROM posts WHERE id IS NOT NULL)
                WHERE rn = 1 AND sentiment_label IN ('POSITIVE', 'NEGATIVE')),
named AS (
  SELECT source, username, id, sentiment_label, CAST(created_at AS DATE) AS day, unnest(list_distinct(list_append(
    list_transform(regexp_extract_all(coalesce(text, ''), '\\$([A-Za-z0-9]+)', 1), lambda x: upper(x)),
    CASE WHEN source = 'ticker_chat' THEN regexp_replace(channel, '-USD$', '') END))) AS symbol FROM first_posts),
moves AS (
  SELECT *, (SELECT arg_min(close, c.day) FROM closes c WHERE c.symbol = n.symbol AND c.day > n.day)
            / nullif((SELECT arg_max(close, c.day) FROM closes c WHERE c.symbol = n.symbol AND c.day <= n.day), 0) - 1 AS move FROM named n),
gains AS (SELECT *, CASE sentiment_label WHEN 'POSITIVE' THEN move ELSE -move END AS gain FROM moves WHERE move IS NOT NULL)
SELECT source, username, count(*) AS calls, count(*) FILTER (gain > 0) AS hits, count(DISTINCT symbol) AS symbols, avg(gain) AS mean_gain FROM gains GROUP BY ALL"""

SMART_WALLETS_SQL = f"""
WITH moved AS (SELECT *, CAST(ts AS DATE) AS day, row_number() OVER () AS nr FROM ({wallets.TRANSFER_INGEST_SQL}) WHERE amount IS NOT NULL),
prices AS (SELECT chain, token, CAST(fetched_at AS DATE) AS day, median(usd_value / amount) AS price
           FROM (SELECT DISTINCT * FROM holdings WHERE kind = 'token' AND amount > 0 AND usd_value IS NOT NULL) GROUP BY ALL),
ends AS (SELECT chain, token, arg_min(price, day) AS first_price, arg_max(price, day) AS latest FROM prices GROUP BY ALL),
valued AS (SELECT m.*, coalesce(p.price, e.first_price) AS price, e.latest FROM moved m JOIN ends e USING (chain, token)
           ASOF LEFT JOIN prices p ON m.chain = p.chain AND m.token = p.token AND m.day >= p.day),
sides AS (
  SELECT dst AS wallet, nr, chain, token, amount * price AS value, CASE WHEN src = dst THEN 0 ELSE amount * (latest - price) END AS gain FROM valued WHERE dst IS NOT NULL
  UNION ALL SELECT src, nr, chain, token, amount * price, -amount * (latest - price) FROM valued WHERE src IS NOT NULL AND src IS DISTINCT FROM dst)
SELECT wallet, count(DISTINCT (chain, token)) AS tokens, count(*) AS transfers, sum(value) AS volume, sum(gain) AS profit FROM sides GROUP BY wallet"""

WALLET_BALANCE_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT wallet, CAST(fetched_at AS DATE) AS day FROM holdings),
seen AS (
  SELECT d.wallet, d.day, h.usd_value, h.amount,
         row_number() OVER (PARTITION BY d.wallet, d.day, chain, token, kind ORDER BY fetched_at DESC, usd_value DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM days d JOIN holdings h ON h.wallet = d.wallet AND CAST(h.fetched_at AS DATE) <= d.day)
SELECT wallet, day, sum(coalesce(usd_value, 0)) AS value, count(*) FILTER (amount > 0) AS assets,
       max(coalesce(usd_value, 0)) / nullif(sum(coalesce(usd_value, 0)), 0) AS top_share
FROM seen WHERE rn = 1 GROUP BY ALL"""
