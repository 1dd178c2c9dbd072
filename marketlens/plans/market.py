"""Price-series jobs over the ``bars`` table: features, flags and signals.

Every job starts from the prepared bars (the latest delivery of each bar,
bars without a close dropped) and keeps one row per bar unless it says
otherwise.  The series key is (symbol, resolution, source), ordered by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import vibe_score
from ..operators import events as ev
from ..operators import features as ft
from ..operators.bars import SERIES, clean_bars, keep_one, latest_bars, prepare_bars, running
from ..operators.indicators import add_rsi_macd, rsi_label
from ..sources.tables import read_table

BAR_OUT = SERIES + ["ts"]


def bars(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Prepared bars of the stored ``bars`` table, restricted to ``columns`` (plus keys, close, seq).

    Naming the columns a job needs keeps the Parquet scan to those columns:
    the per-bar reduction carries only what it is given.
    """
    b = read_table(spark, base, "bars")
    if columns:
        keep = list(dict.fromkeys(["symbol", "ts", "resolution", "source", "close", "seq", *columns]))
        b = b.select(*keep)
    return prepare_bars(b)


def volume_sentiment_events(spark: SparkSession, base: str) -> DataFrame:
    """Bars with both a volume surge (trailing 20-bar z-score above 2) and |social score| above 0.8."""
    df = ev.volume_sentiment_events(bars(spark, base, "volume", "social_score"))
    return df.where(F.col("event_flag") == ev.BIG).select(
        *BAR_OUT, "close", "volume", "social_score", "volume_z", "event_flag")


def moving_average(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Trailing mean close over ``n`` bars."""
    return ft.moving_average(bars(spark, base, "close"), n).select(*BAR_OUT, "close", "ma")


def rolling_volatility(spark: SparkSession, base: str, n: int = 60) -> DataFrame:
    """Sample deviation of close over a full trailing frame of ``n`` bars."""
    return ft.rolling_volatility(bars(spark, base, "close"), n).select(*BAR_OUT, "close", "volatility")


def price_momentum(spark: SparkSession, base: str) -> DataFrame:
    """Close minus the previous bar's close."""
    return ft.momentum(bars(spark, base, "close")).select(*BAR_OUT, "close", "momentum")


def pct_change_returns(spark: SparkSession, base: str) -> DataFrame:
    """Simple return against the previous bar (0 first and for 0/0, NULL for x/0)."""
    return ft.pct_change(bars(spark, base, "close")).select(*BAR_OUT, "close", "ret")


def cumulative_return(spark: SparkSession, base: str) -> DataFrame:
    """Compounded return since the series' first bar."""
    df = ft.cumulative_return(ft.pct_change(bars(spark, base, "close")))
    return df.select(*BAR_OUT, "close", "cum_return")


def annualized_volatility(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """Annualised sample deviation of simple returns over ``n`` bars."""
    df = ft.annualized_volatility(ft.pct_change(bars(spark, base, "close")), n)
    return df.select(*BAR_OUT, "close", "ann_vol")


def rolling_zscore(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Volume z-score against its trailing mean and deviation."""
    return ft.rolling_zscore(bars(spark, base, "volume"), "volume", n, "volume_z").select(*BAR_OUT, "close", "volume", "volume_z")


def anomaly_score(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """Absolute trailing z-score of close."""
    return ft.anomaly_score(bars(spark, base, "close"), "close", n).select(*BAR_OUT, "close", "anomaly")


def series_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Z-score of close against its whole series."""
    return ft.series_zscore(bars(spark, base, "close")).select(*BAR_OUT, "close", "z")


def detrended_zscore(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """Close minus its trailing mean over the whole series' deviation."""
    return ft.detrended_zscore(bars(spark, base, "close"), "close", n).select(*BAR_OUT, "close", "detrended")


def minmax_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Close scaled to the 0..1 range of its series."""
    return ft.minmax_normalize(bars(spark, base, "close")).select(*BAR_OUT, "close", "scaled")


def ma_crossover(spark: SparkSession, base: str, fast: int = 3, slow: int = 12) -> DataFrame:
    """Sign of fast minus slow trailing mean close, on every bar."""
    return ft.ma_crossover(bars(spark, base, "close"), fast, slow).select(*BAR_OUT, "close", "signal")


def bar_feature_panel(spark: SparkSession, base: str) -> DataFrame:
    """The standard trailing features of every bar, computed over one series exchange."""
    df = bars(spark, base, "volume")
    df = ft.moving_average(df, 3, out="ma_3")
    df = ft.rolling_volatility(df, 60, out="volatility_60")
    df = ft.momentum(df)
    df = ft.pct_change(df)
    df = ft.cumulative_return(df)
    df = ft.annualized_volatility(df, 30, out="ann_vol_30")
    df = ft.rolling_zscore(df, "volume", 20, "volume_z")
    return df.select(*BAR_OUT, "close", "ma_3", "volatility_60", "momentum", "ret", "cum_return",
                     "ann_vol_30", "volume_z")


def rsi(spark: SparkSession, base: str, n: int = 14) -> DataFrame:
    """Wilder RSI of close."""
    return add_rsi_macd(bars(spark, base, "close"), n=n).select(*BAR_OUT, "close", "rsi")


def macd(spark: SparkSession, base: str) -> DataFrame:
    """MACD line and signal line (12, 26, 9) with simple-mean seeds."""
    return add_rsi_macd(bars(spark, base, "close")).select(*BAR_OUT, "close", "macd", "macd_signal")


def with_indicator_events(df: DataFrame) -> DataFrame:
    """Prepared bars with rsi, macd, the RSI label and the indicator event flag."""
    return ev.indicator_events(add_rsi_macd(df))


def indicator_events(spark: SparkSession, base: str) -> DataFrame:
    """RSI label per bar and MACD-divergence events while RSI is extreme."""
    df = with_indicator_events(bars(spark, base, "close"))
    return df.select(*BAR_OUT, "rsi", "macd", "macd_signal", "indicator_label", "event_flag")


def indicator_regime_runs(spark: SparkSession, base: str) -> DataFrame:
    """Run number of the RSI label: 1 on the first bar, +1 at every label change."""
    df = add_rsi_macd(bars(spark, base, "close")).withColumn("indicator_label", rsi_label())
    return ft.change_runs(df, "indicator_label").select(*BAR_OUT, "indicator_label", "run")


def range_events(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose high-low range over close exceeds the series' exact 95th percentile."""
    return ev.range_events(bars(spark, base, "high", "low")).select(*BAR_OUT, "tick_volatility", "event_flag")


def range_events_approx(spark: SparkSession, base: str) -> DataFrame:
    """Range events against a bounded-memory percentile sketch, for very long series."""
    return ev.range_events_approx(bars(spark, base, "high", "low")).select(*BAR_OUT, "tick_volatility", "event_flag")


def detect_spikes(spark: SparkSession, base: str, threshold: float = 2.0) -> DataFrame:
    """Bars whose volume is more than ``threshold`` population deviations from the series mean."""
    return ev.detect_spikes(bars(spark, base, "volume"), "volume", threshold).select(*BAR_OUT, "position", "volume", "z")


def with_ratings(b: DataFrame, ratings: DataFrame) -> DataFrame:
    """Bars with the analyst rating in force: the symbol's latest one at or before the bar (NULL before the first).

    Of two ratings given on one day the one fetched later counts.
    """
    r = keep_one(ratings.where(F.col("rating").isNotNull()), ["symbol", "ts"], ["fetched_at", "rating"], "max")
    both = b.withColumn("_is_bar", F.lit(1)).unionByName(
        r.select("symbol", "ts", "rating", F.lit(0).alias("_is_bar")), allowMissingColumns=True)
    upto = Window.partitionBy("symbol").orderBy("ts", "_is_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("rating", F.last("rating", ignorenulls=True).over(upto)).where(F.col("_is_bar") == 1).drop("_is_bar")


def rating_volume_events(spark: SparkSession, base: str, min_run: int = 0) -> DataFrame:
    """Volume above its 95th percentile while a run of one analyst rating is active."""
    rated = with_ratings(bars(spark, base, "volume"), read_table(spark, base, "ratings"))
    return ev.rating_volume_events(rated, "rating", 0.95, min_run).select(*BAR_OUT, "volume", "rating", "run", "event_flag")


def with_activity_score(b: DataFrame, activity: DataFrame) -> DataFrame:
    """Bars with their coin's ``activity_score`` of the day: (followers + changed code lines) / 1000.

    A day without both counts keeps the score before it.
    """
    score = (F.col("followers") + F.col("code_changes")) / 1000
    a = activity.select("symbol", F.to_date("ts").alias("_day"), "fetched_at", score.alias("_score")).where(F.col("_score").isNotNull())
    a = keep_one(a, ["symbol", "_day"], ["fetched_at", "_score"], "max").drop("fetched_at")
    scored = b.withColumn("_day", F.to_date("ts")).join(a, ["symbol", "_day"], "left")
    return scored.withColumn("activity_score", F.last("_score", ignorenulls=True).over(running())).drop("_day", "_score")


def social_growth_events(spark: SparkSession, base: str) -> DataFrame:
    """Volume surge together with growth of the follower and code-activity score above its 95th percentile."""
    df = with_activity_score(bars(spark, base, "volume"), read_table(spark, base, "coin_activity"))
    df = ev.social_growth_events(df, "activity_score")
    return df.select(*BAR_OUT, "volume", "activity_score", "volume_z", "social_growth", "event_flag")


def symbol_day_panel(spark: SparkSession, base: str) -> DataFrame:
    """One row per symbol and day: close and its change, chat posts and their vibe, articles and their sentiment.

    Daily bars give the close before finer ones.  Each table is reduced to a
    row per symbol and day before they meet.
    """
    from .news import first_articles
    from .social import posts

    def pair(symbol, ts):
        return [F.regexp_replace(symbol, "-USD$", "").alias("symbol"), F.to_date(ts).alias("day")]

    closes = bars(spark, base, "close").groupBy(*pair("symbol", "ts")).agg(
        F.max_by("close", F.struct(F.col("resolution") == "1d", "ts", "seq")).alias("close"))
    p = posts(spark, base, "channel", "created_at", "sentiment_label", "sentiment_score", "likes", "reposts", "replies")
    vibe = vibe_score(*[F.col(c) for c in ("sentiment_label", "sentiment_score", "likes", "reposts", "replies")])
    chat = p.where((F.col("source") == "ticker_chat") & F.col("channel").isNotNull()).groupBy(*pair("channel", "created_at")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg(vibe).alias("vibe"))
    news = first_articles(read_table(spark, base, "news", ["url", "fetched_at", "source", "ts", "symbol", "sentiment_score"]))
    news = news.where(F.col("symbol").isNotNull()).groupBy(*pair("symbol", "ts")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("sentiment_score").alias("news_sentiment"))
    panel = closes.unionByName(chat, allowMissingColumns=True).unionByName(news, allowMissingColumns=True)
    panel = panel.where(F.col("day").isNotNull()).groupBy("symbol", "day").agg(
        *[F.max(c).alias(c) for c in ("close", "posts", "vibe", "articles", "news_sentiment")])
    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("close", ignorenulls=True).over(before)
    return panel.withColumn("change", F.try_divide("close", previous) - 1).select(
        "symbol", "day", "close", "change", F.coalesce("posts", F.lit(0)).alias("posts"), "vibe",
        F.coalesce("articles", F.lit(0)).alias("articles"), "news_sentiment")


def clean_bars_job(spark: SparkSession, base: str) -> DataFrame:
    """Bars with every price present, the earliest delivery of each bar."""
    return clean_bars(read_table(spark, base, "bars"))


def best_resolution(spark: SparkSession, base: str, listed=("vendor_a",)) -> DataFrame:
    """Per (source, symbol) the finest preferred resolution that has bars, and its bar count.

    Listed sources prefer 1min, 5min, 1h; other sources 1h, 1d.  The
    preference table is a literal of a handful of rows, joined by broadcast.
    """
    b = read_table(spark, base, "bars", ["source", "symbol", "resolution", "ts", "close"]).where(F.col("close").isNotNull())
    avail = b.groupBy("source", "symbol", "resolution").agg(F.countDistinct("ts").alias("bars"))
    listed = list(listed)
    rank = (
        F.when(F.col("source").isin(listed) if listed else F.lit(False),
               F.when(F.col("resolution") == "1min", 1).when(F.col("resolution") == "5min", 2).when(F.col("resolution") == "1h", 3))
        .otherwise(F.when(F.col("resolution") == "1h", 1).when(F.col("resolution") == "1d", 2))
    )
    ranked = avail.withColumn("_rank", rank).where(F.col("_rank").isNotNull())
    best = ranked.groupBy("source", "symbol").agg(F.min_by(F.struct("resolution", "bars"), "_rank").alias("b"))
    return best.select("source", "symbol", "b.resolution", "b.bars")


def date_chunks(spark: SparkSession, base: str, days: int = 180) -> DataFrame:
    """Per symbol, fixed-length request chunks over its covered dates, with the bars in each."""
    b = read_table(spark, base, "bars", ["symbol", "resolution", "source", "ts"])
    distinct_bars = b.dropDuplicates(["symbol", "resolution", "source", "ts"]).withColumn("d", F.to_date("ts"))
    span = b.groupBy("symbol").agg(F.to_date(F.min("ts")).alias("start"), F.to_date(F.max("ts")).alias("end"))
    chunks = span.select(
        "symbol", "start",
        F.explode(F.sequence(F.lit(0), F.floor(F.datediff("end", "start") / days).cast("int"))).alias("chunk"),
    ).select("symbol", "chunk", F.date_add("start", F.col("chunk") * days).alias("chunk_start"),
             F.date_add("start", (F.col("chunk") + 1) * days).alias("chunk_end"))
    per_bar = distinct_bars.join(span.select("symbol", "start"), "symbol").select(
        "symbol", F.floor(F.datediff("d", "start") / days).cast("int").alias("chunk"))
    counts = per_bar.groupBy("symbol", "chunk").agg(F.count(F.lit(1)).alias("rows"))
    return chunks.join(counts, ["symbol", "chunk"], "left").select(
        "symbol", F.col("chunk").cast("int").alias("chunk"), "chunk_start", "chunk_end",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def symbol_news_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each bar with its symbol's mean tagged-news sentiment (0 without news)."""
    from .news import first_articles

    news = first_articles(read_table(spark, base, "news", ["url", "fetched_at", "source", "ts", "symbol", "sentiment_score"]))
    per_symbol = news.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.avg("sentiment_score").alias("_s"))
    b = latest_bars(read_table(spark, base, "bars", [*BAR_OUT, "close", "seq"]))
    return b.join(per_symbol, "symbol", "left").select(
        *BAR_OUT, "close", F.coalesce("_s", F.lit(0.0)).alias("news_sentiment"))


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

PREPARED_BARS_SQL = """
WITH prepared AS (
  SELECT symbol, ts, resolution, source, open, high, low, close, volume, asset_type, social_score, fetched_at, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, resolution, source, ts ORDER BY seq DESC) AS rn FROM bars)
  WHERE rn = 1 AND close IS NOT NULL)
"""
"""Latest delivery of each bar, bars without a close dropped."""

_S = "PARTITION BY symbol, resolution, source"
_W = f"{_S} ORDER BY ts"

MOVING_AVERAGE_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       avg(close) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma
FROM prepared"""

ROLLING_VOLATILITY_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       CASE WHEN count(*) OVER w = 60 THEN stddev_samp(close) OVER w END AS volatility
FROM prepared WINDOW w AS ({_W} ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)"""

PRICE_MOMENTUM_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close, close - lag(close) OVER ({_W}) AS momentum FROM prepared"""

_RETURNS = PREPARED_BARS_SQL + f""",
returns AS (
  SELECT *, CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 AND close = 0 THEN 0.0 WHEN prev = 0 THEN NULL
                 ELSE close / prev - 1 END AS ret
  FROM (SELECT *, lag(close) OVER ({_W}) AS prev FROM prepared))
"""

PCT_CHANGE_RETURNS_SQL = _RETURNS + "SELECT symbol, resolution, source, ts, close, ret FROM returns"

CUMULATIVE_RETURN_SQL = _RETURNS + f"""
SELECT symbol, resolution, source, ts, close,
       CASE WHEN max(CASE WHEN ret IS NULL THEN 1 ELSE 0 END) OVER r = 0 THEN product(1 + ret) OVER r - 1 END AS cum_return
FROM returns WINDOW r AS ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ANNUALIZED_VOLATILITY_SQL = _RETURNS + f"""
SELECT symbol, resolution, source, ts, close,
       stddev_samp(ret) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) AS ann_vol
FROM returns"""

_VOLUME_Z = f"""
  CASE WHEN volume IS NULL OR stddev_samp(volume) OVER z20 IS NULL OR stddev_samp(volume) OVER z20 = 0 THEN NULL
       ELSE (volume - avg(volume) OVER z20) / stddev_samp(volume) OVER z20 END"""
_Z20 = f"z20 AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"

ROLLING_ZSCORE_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close, volume, {_VOLUME_Z} AS volume_z FROM prepared WINDOW {_Z20}"""

VOLUME_SENTIMENT_EVENTS_SQL = PREPARED_BARS_SQL + f""",
z AS (SELECT *, {_VOLUME_Z} AS volume_z FROM prepared WINDOW {_Z20})
SELECT symbol, resolution, source, ts, close, volume, social_score, volume_z, 'big_event' AS event_flag
FROM z WHERE volume_z > 2 AND abs(social_score) > 0.8"""

ANOMALY_SCORE_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       CASE WHEN stddev_samp(close) OVER w IS NULL OR stddev_samp(close) OVER w = 0 THEN NULL
            ELSE abs((close - avg(close) OVER w) / stddev_samp(close) OVER w) END AS anomaly
FROM prepared WINDOW w AS ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

SERIES_ZSCORE_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       (close - avg(close) OVER a) / nullif(stddev_samp(close) OVER a, 0) AS z
FROM prepared WINDOW a AS ({_S})"""

DETRENDED_ZSCORE_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       (close - avg(close) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
         / nullif(stddev_samp(close) OVER ({_S}), 0) AS detrended
FROM prepared"""

MINMAX_NORMALIZE_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       (close - min(close) OVER a) / (max(close) OVER a - min(close) OVER a + 1e-8) AS scaled
FROM prepared WINDOW a AS ({_S})"""

MA_CROSSOVER_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, close,
       CAST(sign(avg(close) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
               - avg(close) OVER ({_W} ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS INTEGER) AS signal
FROM prepared"""

BAR_FEATURE_PANEL_SQL = _RETURNS + f"""
SELECT symbol, resolution, source, ts, close,
       avg(close) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS ma_3,
       CASE WHEN count(*) OVER w60 = 60 THEN stddev_samp(close) OVER w60 END AS volatility_60,
       close - prev AS momentum, ret,
       CASE WHEN max(CASE WHEN ret IS NULL THEN 1 ELSE 0 END) OVER r = 0 THEN product(1 + ret) OVER r - 1 END AS cum_return,
       stddev_samp(ret) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) AS ann_vol_30,
       {_VOLUME_Z} AS volume_z
FROM returns
WINDOW w60 AS ({_W} ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
       r AS ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {_Z20}"""

RANGE_EVENTS_SQL = PREPARED_BARS_SQL + f""",
t AS (SELECT *, (high - low) / nullif(close, 0) AS tick_volatility FROM prepared)
SELECT symbol, resolution, source, ts, tick_volatility,
       CASE WHEN tick_volatility > quantile_cont(tick_volatility, 0.95) OVER ({_S}) THEN 'big_event' ELSE 'normal' END
         AS event_flag
FROM t"""

DETECT_SPIKES_SQL = PREPARED_BARS_SQL + f""",
v AS (SELECT *, row_number() OVER ({_W}) - 1 AS position,
             (volume - avg(volume) OVER ({_S}))
               / CASE WHEN stddev_pop(volume) OVER ({_S}) = 0 THEN 1 ELSE stddev_pop(volume) OVER ({_S}) END AS z
      FROM prepared WHERE volume IS NOT NULL)
SELECT symbol, resolution, source, ts, position, volume, z FROM v WHERE abs(z) > 2"""

CLEAN_BARS_SQL = """
SELECT symbol, ts, resolution, source, open, high, low, close, volume, asset_type, social_score, fetched_at, seq
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, resolution, source, ts ORDER BY seq) AS rn FROM bars
      WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL)
WHERE rn = 1"""

BEST_RESOLUTION_SQL = """
WITH avail AS (
  SELECT source, symbol, resolution, count(DISTINCT ts) AS bars FROM bars WHERE close IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CASE WHEN source IN ('vendor_a') THEN
                   CASE resolution WHEN '1min' THEN 1 WHEN '5min' THEN 2 WHEN '1h' THEN 3 END
                 ELSE CASE resolution WHEN '1h' THEN 1 WHEN '1d' THEN 2 END END AS pref
  FROM avail)
SELECT source, symbol, resolution, bars
FROM (SELECT *, row_number() OVER (PARTITION BY source, symbol ORDER BY pref) AS rn FROM ranked WHERE pref IS NOT NULL)
WHERE rn = 1"""

SYMBOL_NEWS_SENTIMENT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, resolution, source, ts ORDER BY seq DESC) AS rn
                 FROM bars) WHERE rn = 1),
articles AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, source, ts) AS rn FROM news)
  WHERE rn = 1),
per_symbol AS (SELECT symbol, avg(sentiment_score) AS s FROM articles WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT b.symbol, b.resolution, b.source, b.ts, b.close, coalesce(p.s, 0.0) AS news_sentiment
FROM latest b LEFT JOIN per_symbol p ON b.symbol = p.symbol"""

DATE_CHUNKS_SQL = """
WITH span AS (SELECT symbol, CAST(min(ts) AS DATE) AS s, CAST(max(ts) AS DATE) AS e FROM bars GROUP BY symbol),
chunks AS (SELECT symbol, s, unnest(range(0, CAST(floor((e - s) / 180) AS BIGINT) + 1)) AS chunk FROM span),
distinct_bars AS (SELECT DISTINCT symbol, resolution, source, ts FROM bars),
counted AS (
  SELECT b.symbol, CAST(floor((CAST(b.ts AS DATE) - sp.s) / 180) AS BIGINT) AS chunk, count(*) AS rows
  FROM distinct_bars b JOIN span sp ON b.symbol = sp.symbol GROUP BY ALL)
SELECT c.symbol, CAST(c.chunk AS INTEGER) AS chunk, CAST(c.s + CAST(c.chunk * 180 AS INTEGER) AS DATE) AS chunk_start,
       CAST(c.s + CAST((c.chunk + 1) * 180 AS INTEGER) AS DATE) AS chunk_end, coalesce(r.rows, 0) AS rows
FROM chunks c LEFT JOIN counted r ON c.symbol = r.symbol AND c.chunk = r.chunk"""

_RSI_CTE = PREPARED_BARS_SQL.replace("WITH prepared AS", "WITH RECURSIVE prepared AS") + f""",
numbered AS (
  SELECT *, row_number() OVER ({_W}) - 1 AS t, close - lag(close) OVER ({_W}) AS d FROM prepared),
moves AS (SELECT symbol, resolution, source, t, greatest(d, 0) AS gain, greatest(-d, 0) AS loss FROM numbered WHERE t >= 1),
seed AS (
  SELECT symbol, resolution, source, 14 AS t, avg(gain) AS g, avg(loss) AS l
  FROM moves WHERE t BETWEEN 1 AND 14 GROUP BY symbol, resolution, source HAVING count(*) = 14),
smooth AS (
  SELECT * FROM seed
  UNION ALL
  SELECT m.symbol, m.resolution, m.source, m.t, (s.g * 13 + m.gain) / 14, (s.l * 13 + m.loss) / 14
  FROM smooth s JOIN moves m
    ON m.symbol = s.symbol AND m.resolution = s.resolution AND m.source = s.source AND m.t = s.t + 1),
with_rsi AS (
  SELECT n.*, CASE WHEN s.g + s.l = 0 THEN 0.0 ELSE 100 * s.g / (s.g + s.l) END AS rsi
  FROM numbered n LEFT JOIN smooth s
    ON n.symbol = s.symbol AND n.resolution = s.resolution AND n.source = s.source AND n.t = s.t)
"""
"""Wilder RSI (n = 14) as a recursive smoothing over each series."""

RSI_SQL = _RSI_CTE + "SELECT symbol, resolution, source, ts, close, rsi FROM with_rsi"

INDICATOR_REGIME_RUNS_SQL = _RSI_CTE + f""",
labelled AS (
  SELECT *, CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS indicator_label
  FROM with_rsi),
changes AS (
  SELECT *, CASE WHEN lag(indicator_label) OVER ({_W}) IS NULL OR lag(indicator_label) OVER ({_W}) <> indicator_label
                 THEN 1 ELSE 0 END AS chg
  FROM labelled)
SELECT symbol, resolution, source, ts, indicator_label,
       sum(chg) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
FROM changes"""

_MACD_TAIL = f""",
ordinal AS (SELECT symbol, resolution, source, close, t + 1 AS b FROM numbered),
ema_seed AS (
  SELECT symbol, resolution, source, 26 AS b, avg(close) FILTER (WHERE b <= 26) AS slow,
         avg(close) FILTER (WHERE b BETWEEN 15 AND 26) AS fast
  FROM ordinal GROUP BY symbol, resolution, source HAVING count(*) >= 34),
ema AS (
  SELECT * FROM ema_seed
  UNION ALL
  SELECT o.symbol, o.resolution, o.source, o.b, 2.0 / 27 * o.close + (1 - 2.0 / 27) * e.slow,
         2.0 / 13 * o.close + (1 - 2.0 / 13) * e.fast
  FROM ema e JOIN ordinal o
    ON o.symbol = e.symbol AND o.resolution = e.resolution AND o.source = e.source AND o.b = e.b + 1),
line AS (SELECT symbol, resolution, source, b, fast - slow AS raw FROM ema),
signal_seed AS (
  SELECT symbol, resolution, source, 34 AS b, avg(raw) AS sig FROM line WHERE b BETWEEN 26 AND 34
  GROUP BY symbol, resolution, source),
signal AS (
  SELECT * FROM signal_seed
  UNION ALL
  SELECT l.symbol, l.resolution, l.source, l.b, 0.2 * l.raw + 0.8 * s.sig
  FROM signal s JOIN line l
    ON l.symbol = s.symbol AND l.resolution = s.resolution AND l.source = s.source AND l.b = s.b + 1),
with_macd AS (
  SELECT w.*, s.b AS _b, l.raw AS macd, s.sig AS macd_signal
  FROM with_rsi w
  LEFT JOIN signal s ON w.symbol = s.symbol AND w.resolution = s.resolution AND w.source = s.source AND s.b = w.t + 1
  LEFT JOIN line l ON s.symbol = l.symbol AND s.resolution = l.resolution AND s.source = l.source AND l.b = s.b)
"""
"""MACD (12, 26, 9) with simple-mean seeds, as two recursive smoothings."""

MACD_SQL = _RSI_CTE + _MACD_TAIL + "SELECT symbol, resolution, source, ts, close, macd, macd_signal FROM with_macd"

INDICATOR_EVENTS_SQL = _RSI_CTE + _MACD_TAIL + f"""
SELECT symbol, resolution, source, ts, rsi, macd, macd_signal,
       CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS indicator_label,
       CASE WHEN abs(macd - macd_signal) > stddev_samp(macd) OVER ({_S}) AND abs(rsi - 50) > 20
            THEN 'big_event' ELSE 'normal' END AS event_flag
FROM with_macd"""

SYMBOL_DAY_PANEL_SQL = PREPARED_BARS_SQL.rstrip() + """,
closes AS (
  SELECT regexp_replace(symbol, '-USD$', '') AS symbol, CAST(ts AS DATE) AS day,
         arg_max(close, (CASE WHEN resolution = '1d' THEN 1 ELSE 0 END, ts, seq)) AS close
  FROM prepared GROUP BY ALL),
first_posts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, id ORDER BY seq) AS rn FROM posts WHERE id IS NOT NULL)
  WHERE rn = 1 AND source = 'ticker_chat' AND channel IS NOT NULL),
chat AS (
  SELECT regexp_replace(channel, '-USD$', '') AS symbol, CAST(created_at AS DATE) AS day, count(*) AS posts,
         avg(least(greatest((CASE sentiment_label WHEN 'POSITIVE' THEN coalesce(sentiment_score, 0.0)
                                  WHEN 'NEGATIVE' THEN -coalesce(sentiment_score, 0.0) ELSE 0.0 END
                             + (coalesce(likes, 0) + 2 * coalesce(reposts, 0) + coalesce(replies, 0)) / 1000.0) * 5, 0.0), 10.0)) AS vibe
  FROM first_posts GROUP BY ALL),
articles AS (
  SELECT regexp_replace(symbol, '-USD$', '') AS symbol, CAST(ts AS DATE) AS day, count(*) AS articles,
         avg(sentiment_score) AS news_sentiment
  FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, source, ts) AS rn FROM news)
  WHERE rn = 1 AND symbol IS NOT NULL GROUP BY ALL),
days AS (SELECT symbol, day FROM closes UNION SELECT symbol, day FROM chat UNION SELECT symbol, day FROM articles),
joined AS (SELECT * FROM days LEFT JOIN closes USING (symbol, day) LEFT JOIN chat USING (symbol, day)
           LEFT JOIN articles USING (symbol, day) WHERE day IS NOT NULL)
SELECT symbol, day, close,
       close / nullif(last_value(close IGNORE NULLS) OVER (
         PARTITION BY symbol ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1 AS change,
       coalesce(posts, 0) AS posts, vibe, coalesce(articles, 0) AS articles, news_sentiment
FROM joined"""
