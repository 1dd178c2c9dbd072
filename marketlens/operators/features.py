"""Trailing and whole-series features of price series.

Frames count bars, not time, and include the current bar.  Deviations are
sample deviations unless stated; a zero or undefined denominator gives NULL.
All features of one series share a single ``partitionBy(series)`` exchange,
so adding features to a query adds sorts at most, never shuffles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bars import running, series_window, trailing, whole


def _nonzero(c: Column) -> Column:
    return F.when(c != 0, c)


def moving_average(df: DataFrame, n: int = 3, col: str = "close", out: str = "ma", keys=None) -> DataFrame:
    """Trailing mean over the current and previous ``n - 1`` bars; ``n <= 0`` gives no rows."""
    if n <= 0:
        return df.withColumn(out, F.lit(None).cast("double")).where(F.lit(False))
    return df.withColumn(out, F.avg(col).over(trailing(n, keys)))


def rolling_volatility(df: DataFrame, n: int = 60, col: str = "close", out: str = "volatility", keys=None) -> DataFrame:
    """Sample deviation over a full trailing frame of ``n`` bars; NULL until ``n`` bars exist."""
    w = trailing(n, keys)
    return df.withColumn(out, F.when(F.count(F.lit(1)).over(w) == n, F.stddev_samp(col).over(w)))


def momentum(df: DataFrame, col: str = "close", out: str = "momentum", keys=None) -> DataFrame:
    """Change against the previous bar; NULL on the first bar."""
    return df.withColumn(out, F.col(col) - F.lag(col).over(series_window(keys)))


def pct_change_expr(x: Column, prev: Column) -> Column:
    """``x / prev - 1``: 0 with no previous value and for 0/0, NULL for x/0."""
    return (
        F.when(prev.isNull(), F.lit(0.0))
        .when((prev == 0) & (x == 0), F.lit(0.0))
        .when(prev == 0, F.lit(None).cast("double"))
        .otherwise(x / prev - 1)
    )


def pct_change(df: DataFrame, col: str = "close", out: str = "ret", keys=None) -> DataFrame:
    """Simple return against the previous bar of the series."""
    return df.withColumn(out, pct_change_expr(F.col(col), F.lag(col).over(series_window(keys))))


def cumulative_return(df: DataFrame, ret: str = "ret", out: str = "cum_return", keys=None) -> DataFrame:
    """Running product of ``1 + ret`` minus 1; NULL from the first NULL return on."""
    w = running(keys)
    broken = F.max(F.col(ret).isNull().cast("int")).over(w)
    return df.withColumn(out, F.when(broken == 0, F.product(F.col(ret) + 1).over(w) - 1))


def annualized_volatility(df: DataFrame, n: int = 30, ret: str = "ret", out: str = "ann_vol", keys=None) -> DataFrame:
    """Sample deviation of returns over ``n`` bars times sqrt(252); NULL under two returns."""
    return df.withColumn(out, F.stddev_samp(ret).over(trailing(n, keys)) * F.lit(math.sqrt(252.0)))


def rolling_zscore(df: DataFrame, col: str = "volume", n: int = 20, out: str | None = None, keys=None) -> DataFrame:
    """``(x - mean) / sd`` over the trailing frame; NULL for a NULL x or a 0/NULL deviation."""
    w = trailing(n, keys)
    sd = _nonzero(F.stddev_samp(col).over(w))
    return df.withColumn(out or f"{col}_z", (F.col(col) - F.avg(col).over(w)) / sd)


def anomaly_score(df: DataFrame, col: str = "close", n: int = 30, out: str = "anomaly", keys=None) -> DataFrame:
    """Absolute trailing z-score."""
    return rolling_zscore(df, col, n, "_z", keys).withColumn(out, F.abs("_z")).drop("_z")


def series_zscore(df: DataFrame, col: str = "close", out: str = "z", keys=None) -> DataFrame:
    """Z-score against the whole series, future bars included (look-ahead)."""
    w = whole(keys)
    return df.withColumn(out, (F.col(col) - F.avg(col).over(w)) / _nonzero(F.stddev_samp(col).over(w)))


def detrended_zscore(df: DataFrame, col: str = "close", n: int = 7, out: str = "detrended", keys=None) -> DataFrame:
    """Value minus its trailing mean, over the whole series' deviation (look-ahead)."""
    return df.withColumn(
        out,
        (F.col(col) - F.avg(col).over(trailing(n, keys))) / _nonzero(F.stddev_samp(col).over(whole(keys))),
    )


def minmax_normalize(df: DataFrame, col: str = "close", out: str = "scaled", keys=None) -> DataFrame:
    """``(x - min) / (max - min + 1e-8)`` over the whole series (look-ahead)."""
    w = whole(keys)
    lo = F.min(col).over(w)
    return df.withColumn(out, (F.col(col) - lo) / (F.max(col).over(w) - lo + F.lit(1e-8)))


def ma_crossover(df: DataFrame, fast: int = 3, slow: int = 12, col: str = "close", out: str = "signal", keys=None) -> DataFrame:
    """+1, -1 or 0 as the fast trailing mean is above, below or equal to the slow one, on every bar."""
    diff = F.avg(col).over(trailing(fast, keys)) - F.avg(col).over(trailing(slow, keys))
    return df.withColumn(out, F.signum(diff).cast("int"))


def change_runs(df: DataFrame, label: str, out: str = "run", keys=None) -> DataFrame:
    """Run number of a label: 1 on the first bar, +1 at every change (NULL-safe comparison)."""
    prev = F.lag(label).over(series_window(keys))
    first = F.row_number().over(series_window(keys)) == 1
    changed = F.when(first, 1).when(~F.col(label).eqNullSafe(prev), 1).otherwise(0)
    return df.withColumn("_chg", changed).withColumn(out, F.sum("_chg").over(running(keys)).cast("bigint")).drop("_chg")


def running_total(df: DataFrame, col: str, out: str, keys: list[str], order) -> DataFrame:
    """Cumulative sum per key in the given order."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(col).over(w))
