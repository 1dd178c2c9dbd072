"""Strategy signals and trade P&L as table operators over all series at once.

A strategy maps each bar to an action (``buy``, ``sell``, ``close`` or NULL)
using only the current and earlier bars of its series; trades and summaries
follow from the actions with windows, never with a bar-by-bar loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .bars import SERIES, series_window, trailing


def bar_number(keys=None):
    """1-based position of a bar in its series."""
    return F.row_number().over(series_window(keys))


def baseline_signals(df: DataFrame) -> DataFrame:
    """Buy whenever close is positive."""
    return df.withColumn("action", F.when(F.col("close") > 0, F.lit("buy")))


def sentiment_momentum_signals(df: DataFrame, threshold: float = 0.6, period: int = 10, keys=None) -> DataFrame:
    """From bar ``period`` on, buy when sentiment is above ``threshold`` and above its value ``period - 1`` bars earlier."""
    prev = F.lag("social_score", period - 1).over(series_window(keys))
    cond = (bar_number(keys) >= period) & (F.col("social_score") > threshold) & (F.col("social_score") > prev)
    return df.withColumn("action", F.when(cond, F.lit("buy")))


def mean_reversion_signals(df: DataFrame, n: int = 20, band: float = 0.02, keys=None) -> DataFrame:
    """From bar ``n`` on, buy below and sell above a +-``band`` band around the trailing mean close."""
    df = df.withColumn("mean", F.avg("close").over(trailing(n, keys)))
    ready = bar_number(keys) >= n
    act = (F.when(ready & (F.col("close") < (1 - band) * F.col("mean")), F.lit("buy"))
           .when(ready & (F.col("close") > (1 + band) * F.col("mean")), F.lit("sell")))
    return df.withColumn("action", act)


def intrabar_trades(signals: DataFrame) -> DataFrame:
    """Each buy is a one-unit long from the bar's open (its close if open is NULL) to its close."""
    buys = signals.where(F.col("action") == "buy")
    entry = F.coalesce(F.col("open"), F.col("close"))
    return buys.select(*SERIES, "ts", entry.alias("entry_price"), F.col("close").alias("exit_price"),
                       F.lit(1.0).alias("size"), (F.col("close") - entry).alias("pnl"))


def position_trades(signals: DataFrame, keys=None) -> DataFrame:
    """Buy opens a long and sell a short (one unit, at the close); ``close`` exits all open trades.

    Trades never closed exit at the series' last bar.  The next ``close``
    action and the last bar are found with running windows in descending time
    order, which Spark evaluates incrementally.
    """
    keys = keys or SERIES
    desc = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    later = desc.rowsBetween(Window.unboundedPreceding, -1)
    upto = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_close = F.col("action") == "close"
    df = signals.select(
        *keys, "ts", "close", "action",
        F.last(F.when(is_close, F.struct("ts", "close")), ignorenulls=True).over(later).alias("_next"),
        F.first(F.struct("ts", "close")).over(upto).alias("_last"))
    opens = df.where(F.col("action").isin("buy", "sell"))
    exit_ = F.coalesce(F.col("_next"), F.col("_last"))
    side = F.when(F.col("action") == "buy", F.lit("long")).otherwise(F.lit("short"))
    sign = F.when(F.col("action") == "buy", F.lit(1.0)).otherwise(F.lit(-1.0))
    return opens.select(*keys, "ts", side.alias("side"), F.col("close").alias("entry_price"),
                        exit_.ts.alias("exit_time"), exit_.close.alias("exit_price"),
                        ((exit_.close - F.col("close")) * sign).alias("pnl"))


def trade_summary(trades: DataFrame, series: DataFrame, capital: float, fee: float = 0.0, keys=None) -> DataFrame:
    """Per series: trade count, profit after fees, final capital; series without trades give 0."""
    keys = keys or SERIES
    size = F.col("size") if "size" in trades.columns else F.lit(1.0)
    net = F.col("pnl") - fee * (F.col("entry_price") + F.coalesce(F.col("exit_price"), F.col("entry_price"))) * size
    agg = trades.groupBy(*keys).agg(F.count(F.lit(1)).alias("trades"), F.sum(net).alias("profit"))
    out = series.select(*keys).distinct().join(agg, keys, "left")
    return out.select(*keys, F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
                      F.coalesce("profit", F.lit(0.0)).alias("profit")).withColumn(
        "final_capital", F.lit(float(capital)) + F.col("profit"))


def with_brackets(events: DataFrame, size: float = 10000.0, stop: float = 0.05, target: float = 0.10,
                  sentiment: float = 0.8, where=None) -> DataFrame:
    """Add side, size, entry price, stop and target of the order that each row opens, NULL where it opens none.

    Long on positive and short on negative extreme sentiment, with stop and target
    set from the close; ``where`` narrows the rows that may open an order.
    """
    score = F.col("social_score") if where is None else F.when(where, F.col("social_score"))
    side = F.when(score > sentiment, F.lit("long")).when(score < -sentiment, F.lit("short"))
    long_, short = F.col("side") == "long", F.col("side") == "short"
    return events.withColumn("side", side).withColumns({
        "size": F.when(F.col("side").isNotNull(), F.lit(float(size))),
        "entry_price": F.when(F.col("side").isNotNull(), F.col("close")),
        "stop_loss": F.when(long_, (1 - stop) * F.col("close")).when(short, (1 + stop) * F.col("close")),
        "take_profit": F.when(long_, (1 + target) * F.col("close")).when(short, (1 - target) * F.col("close")),
    })


def bracket_orders(events: DataFrame, size: float = 10000.0, stop: float = 0.05, target: float = 0.10,
                   sentiment: float = 0.8) -> DataFrame:
    """The orders of ``with_brackets`` alone."""
    return with_brackets(events, size, stop, target, sentiment).where(F.col("side").isNotNull()).select(
        *SERIES, "ts", "side", "size", "entry_price", "stop_loss", "take_profit")


def first_touch(high: np.ndarray, low: np.ndarray, start: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """For each order, the first bar from ``start`` on with a high of ``above`` or a low of ``below``; -1 if none.

    Highs and lows are kept for blocks of one, two, four and more bars.  A search
    climbs to larger blocks while none is touched, then halves the touched one.
    """
    depth = max(len(high) - 1, 0).bit_length()
    pad = (0, (1 << depth) - len(high))
    blank = np.isnan(high) | np.isnan(low)
    highs = [np.pad(np.where(blank, -np.inf, high), pad, constant_values=-np.inf)]
    lows = [np.pad(np.where(blank, np.inf, low), pad, constant_values=np.inf)]
    for _ in range(depth):
        highs.append(highs[-1].reshape(-1, 2).max(1))
        lows.append(lows[-1].reshape(-1, 2).min(1))

    def touched(level: int, block: np.ndarray, of: np.ndarray) -> np.ndarray:
        return (highs[level][block] >= above[of]) | (lows[level][block] <= below[of])

    at, found = start.copy(), np.full(len(start), -1)
    for level in range(depth + 1):
        asked = np.flatnonzero((found < 0) & (at < len(highs[level])) & ((at % 2 == 1) | (level == depth)))
        found[asked[touched(level, at[asked], asked)]] = level
        at = np.where(found < 0, (at + 1) // 2, at)
    for level in range(depth, 0, -1):
        inside = np.flatnonzero(found >= level)
        at[inside] = 2 * at[inside] + ~touched(level - 1, 2 * at[inside], inside)
    return np.where(found < 0, -1, at)


def _exits(pdf: pd.DataFrame, fee: float) -> pd.DataFrame:
    """Exit of every bracket of one series: the first later bar touching its stop or target."""
    pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
    high, low = pdf["high"].to_numpy(dtype=float), pdf["low"].to_numpy(dtype=float)
    opened = np.flatnonzero(pdf["side"].notna().to_numpy())
    orders = pdf.iloc[opened].reset_index(drop=True)
    long_ = (orders["side"] == "long").to_numpy()
    entry, size, stop, target = (orders[c].to_numpy(dtype=float) for c in ("entry_price", "size", "stop_loss", "take_profit"))
    exit_at = first_touch(high, low, opened + 1, np.where(long_, target, stop), np.where(long_, stop, target))
    closed = exit_at >= 0
    stopped = np.where(long_, low[exit_at] <= stop, high[exit_at] >= stop)
    price = np.where(stopped, stop, target)
    pnl = (price - entry) * size * np.where(long_, 1.0, -1.0) - fee * size * (entry + price)
    out = orders[[*SERIES, "ts", "side"]].copy()
    out["exit_time"] = pdf["ts"].iloc[exit_at].reset_index(drop=True).where(closed)
    out["exit_price"] = np.where(closed, price, np.nan)
    out["exit_reason"] = pd.Series(np.where(stopped, "stop", "target"), dtype=object).where(closed, None)
    out["pnl"] = np.where(closed, pnl, 0.0)
    return out


def bracket_exits(bars_with_orders: DataFrame, fee: float = 0.001, keys=None) -> DataFrame:
    """Exit time, price and reason of each bracket: the first later bar of its series touching stop or target.

    A touch depends on each order's own levels, so no window frame finds it; one
    grouped pass per series (bounded by the calendar) searches blocks of bars, in
    time that grows with the logarithm of the series' length.  The stop
    wins when both levels are touched; untouched orders stay open with pnl 0.
    """
    keys = keys or SERIES
    cols = [*keys, "ts", "high", "low", "side", "size", "entry_price", "stop_loss", "take_profit"]
    schema = ("symbol string, resolution string, source string, ts timestamp, side string, exit_time timestamp, "
              "exit_price double, exit_reason string, pnl double")
    return bars_with_orders.select(*cols).groupBy(*keys).applyInPandas(lambda p: _exits(p, fee), schema)
