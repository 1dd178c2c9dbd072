"""Price bars: one revision per bar, and the ordered series windows over them.

A series is one symbol at one bar resolution from one vendor.  Its length is
bounded by the calendar (a year of one-minute bars is about half a million
rows), not by the size of the data set, so a window partitioned by series
keeps each task bounded however many series the data holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SERIES = ["symbol", "resolution", "source"]
BAR_KEY = SERIES + ["ts"]
BAR_COLUMNS = [
    "symbol", "ts", "resolution", "source", "open", "high", "low", "close",
    "volume", "asset_type", "social_score", "fetched_at", "seq",
]


def series_window(keys: list[str] | None = None, order: str = "ts") -> WindowSpec:
    """Rows of one series in time order; every feature of a table reuses it."""
    return Window.partitionBy(*(keys or SERIES)).orderBy(order)


def trailing(n: int, keys: list[str] | None = None, order: str = "ts") -> WindowSpec:
    """The current bar and the ``n - 1`` bars before it."""
    return series_window(keys, order).rowsBetween(1 - n, Window.currentRow)


def running(keys: list[str] | None = None, order: str = "ts") -> WindowSpec:
    """From a series' first bar up to and including the current one."""
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: list[str] | None = None) -> WindowSpec:
    """Every bar of the series, earlier and later (look-ahead statistics)."""
    return Window.partitionBy(*(keys or SERIES))


def keep_one(df: DataFrame, key: list[str], order, pick: str = "max") -> DataFrame:
    """One row per ``key``: the row with the largest (``pick='max'``) or smallest ``order``.

    Written as a grouped ``max_by``/``min_by`` rather than a ranking window, so
    the work is partially aggregated before the shuffle: a key delivered
    millions of times (a hot group of copies) collapses map-side and never
    lands whole in one task.
    """
    rest = [c for c in df.columns if c not in key]
    chooser = F.max_by if pick == "max" else F.min_by
    order_col = order if not isinstance(order, (list, tuple)) else F.struct(*order)
    row = chooser(F.struct(*rest), order_col).alias("_row")
    return df.groupBy(*key).agg(row).select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_bars(bars: DataFrame) -> DataFrame:
    """The latest delivery (highest ``seq``) of every bar; exact repeats collapse."""
    return keep_one(bars, BAR_KEY, "seq", "max").select(*[c for c in BAR_COLUMNS if c in bars.columns])


def prepare_bars(bars: DataFrame) -> DataFrame:
    """Latest revision of each bar, with bars whose latest close is NULL dropped."""
    return latest_bars(bars).where(F.col("close").isNotNull())


def clean_bars(bars: DataFrame, required=("open", "high", "low", "close", "volume")) -> DataFrame:
    """Drop bars missing a required price, then keep the earliest delivery of each bar.

    The winning row is returned unchanged, including inconsistent bars
    (high below low): cleaning here is about completeness, not plausibility.
    """
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return keep_one(bars.where(cond), BAR_KEY, "seq", "min").select(*bars.columns)
