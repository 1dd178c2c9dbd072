"""Signal, trade and P&L jobs over the prepared bars."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import trading as td
from ..operators.bars import SERIES
from ..sources.tables import write_version
from .market import PREPARED_BARS_SQL, bars

BAR_OUT = SERIES + ["ts"]


def baseline_signals(spark: SparkSession, base: str) -> DataFrame:
    """The baseline strategy's action on every bar: buy whenever close is positive."""
    return td.baseline_signals(bars(spark, base, "close")).select(*BAR_OUT, "close", "action")


def sentiment_momentum_signals(spark: SparkSession, base: str, threshold: float = 0.6, period: int = 10) -> DataFrame:
    """Buy when social sentiment is above a threshold and above its value nine bars earlier."""
    return td.sentiment_momentum_signals(bars(spark, base, "social_score"), threshold, period).select(*BAR_OUT, "social_score", "action")


def mean_reversion_signals(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Buy below and sell above a 2% band around the trailing mean close."""
    return td.mean_reversion_signals(bars(spark, base, "close"), n).select(*BAR_OUT, "close", "mean", "action")


def intrabar_trades(spark: SparkSession, base: str) -> DataFrame:
    """Each baseline buy as a one-unit long from the bar's open to its close."""
    return td.intrabar_trades(td.baseline_signals(bars(spark, base, "open")))


def position_trades(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """Positions of the mean-reversion strategy, closed by a close signal or at the series end."""
    return td.position_trades(td.mean_reversion_signals(bars(spark, base, "close"), n))


def trade_summary(spark: SparkSession, base: str, capital: float = 10000.0, fee: float = 0.0, n: int = 20) -> DataFrame:
    """Per series: trades, profit and final capital of the mean-reversion position strategy."""
    b = bars(spark, base, "close")
    trades = td.position_trades(td.mean_reversion_signals(b, n))
    return td.trade_summary(trades, b, capital, fee)


def _brackets(b: DataFrame) -> DataFrame:
    events = ev.volume_sentiment_events(b).where(F.col("event_flag") == ev.BIG)
    return td.bracket_orders(events)


def bracket_signals(spark: SparkSession, base: str) -> DataFrame:
    """A long or short bracket order with stop and target on every big market event."""
    return _brackets(bars(spark, base, "volume", "social_score"))


def bracket_exits(spark: SparkSession, base: str) -> DataFrame:
    """Where each bracket order exits: the first later bar touching its stop or target."""
    b = ev.volume_sentiment_events(bars(spark, base, "volume", "social_score", "high", "low"))
    return td.bracket_exits(td.with_brackets(b, where=F.col("event_flag") == ev.BIG))


STRATEGIES = ["baseline", "bracket", "mean_reversion", "sentiment_momentum"]


def strategy_comparison(spark: SparkSession, base: str) -> DataFrame:
    """The four strategies ranked on every series by profit per money staked, those without trades included."""
    b = write_version(bars(spark, base, "open", "high", "low", "volume", "social_score"), "strategy_bars")
    flagged = ev.volume_sentiment_events(b)
    orders = td.bracket_orders(flagged.where(F.col("event_flag") == ev.BIG))
    exits = td.bracket_exits(td.with_brackets(flagged, where=F.col("event_flag") == ev.BIG))
    closed = exits.where(F.col("exit_time").isNotNull()).select(*BAR_OUT, "pnl").join(
        orders.select(*BAR_OUT, "entry_price", "size"), BAR_OUT)
    trades = {
        "baseline": td.intrabar_trades(td.baseline_signals(b)),
        "bracket": closed,
        "mean_reversion": td.position_trades(td.mean_reversion_signals(b)).withColumn("size", F.lit(1.0)),
        "sentiment_momentum": td.position_trades(td.sentiment_momentum_signals(b)).withColumn("size", F.lit(1.0)),
    }
    totals = reduce(DataFrame.unionByName, [
        t.groupBy(*SERIES).agg(
            F.count(F.lit(1)).alias("trades"), F.count_if(F.col("pnl") > 0).alias("wins"), F.sum("pnl").alias("profit"),
            F.sum(F.col("entry_price") * F.col("size")).alias("staked")).withColumn("strategy", F.lit(name))
        for name, t in trades.items()])
    every = b.select(*SERIES).distinct().withColumn("strategy", F.explode(F.array(*[F.lit(s) for s in STRATEGIES])))
    out = every.join(totals, [*SERIES, "strategy"], "left").fillna(0, ["trades", "wins", "profit", "staked"])
    out = out.withColumn("roi", F.try_divide("profit", "staked"))
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.col("roi").desc_nulls_last(), "strategy"))
    return out.select(*SERIES, "strategy", "trades", "wins", "profit", "staked", "roi", rank.alias("rank"))


# -- Reference SQL (DuckDB; tables as views under their names) ---------------------

_W = "PARTITION BY symbol, resolution, source ORDER BY ts"

BASELINE_SIGNALS_SQL = PREPARED_BARS_SQL + """
SELECT symbol, resolution, source, ts, close, CASE WHEN close > 0 THEN 'buy' END AS action FROM prepared"""

SENTIMENT_MOMENTUM_SIGNALS_SQL = PREPARED_BARS_SQL + f"""
SELECT symbol, resolution, source, ts, social_score,
       CASE WHEN row_number() OVER ({_W}) >= 10 AND social_score > 0.6
                 AND social_score > lag(social_score, 9) OVER ({_W}) THEN 'buy' END AS action
FROM prepared"""

_MEAN_REVERSION = PREPARED_BARS_SQL + f""",
signals AS (
  SELECT *, CASE WHEN n >= 20 AND close < 0.98 * mean THEN 'buy' WHEN n >= 20 AND close > 1.02 * mean THEN 'sell' END AS action
  FROM (SELECT *, row_number() OVER ({_W}) AS n,
               avg(close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS mean FROM prepared))
"""

MEAN_REVERSION_SIGNALS_SQL = _MEAN_REVERSION + "SELECT symbol, resolution, source, ts, close, mean, action FROM signals"

INTRABAR_TRADES_SQL = PREPARED_BARS_SQL + """
SELECT symbol, resolution, source, ts, coalesce(open, close) AS entry_price, close AS exit_price, 1.0 AS size,
       close - coalesce(open, close) AS pnl
FROM prepared WHERE close > 0"""

_POSITIONS = _MEAN_REVERSION + f""",
marked AS (
  SELECT *, max(ts) OVER (PARTITION BY symbol, resolution, source) AS last_ts FROM signals),
trades AS (
  SELECT o.symbol, o.resolution, o.source, o.ts, CASE WHEN o.action = 'buy' THEN 'long' ELSE 'short' END AS side,
         o.close AS entry_price, x.ts AS exit_time, x.close AS exit_price,
         (x.close - o.close) * CASE WHEN o.action = 'buy' THEN 1 ELSE -1 END AS pnl
  FROM marked o JOIN marked x
    ON x.symbol = o.symbol AND x.resolution = o.resolution AND x.source = o.source AND x.ts = o.last_ts
  WHERE o.action IN ('buy', 'sell'))
"""

POSITION_TRADES_SQL = _POSITIONS + "SELECT * FROM trades"
"""Mean-reversion never emits ``close``, so every position exits on the series' last bar."""

TRADE_SUMMARY_SQL = _POSITIONS + """
SELECT s.symbol, s.resolution, s.source, CAST(count(t.pnl) AS BIGINT) AS trades, coalesce(sum(t.pnl), 0.0) AS profit,
       10000.0 + coalesce(sum(t.pnl), 0.0) AS final_capital
FROM (SELECT DISTINCT symbol, resolution, source FROM prepared) s
LEFT JOIN trades t ON s.symbol = t.symbol AND s.resolution = t.resolution AND s.source = t.source
GROUP BY ALL"""

BRACKET_SIGNALS_SQL = PREPARED_BARS_SQL + f""",
z AS (SELECT *, CASE WHEN volume IS NULL OR stddev_samp(volume) OVER z20 IS NULL OR stddev_samp(volume) OVER z20 = 0
                     THEN NULL ELSE (volume - avg(volume) OVER z20) / stddev_samp(volume) OVER z20 END AS volume_z
      FROM prepared WINDOW z20 AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, resolution, source, ts, CASE WHEN social_score > 0.8 THEN 'long' ELSE 'short' END AS side,
       10000.0 AS size, close AS entry_price,
       CASE WHEN social_score > 0.8 THEN 0.95 * close ELSE 1.05 * close END AS stop_loss,
       CASE WHEN social_score > 0.8 THEN 1.1 * close ELSE 0.9 * close END AS take_profit
FROM z WHERE volume_z > 2 AND abs(social_score) > 0.8"""
