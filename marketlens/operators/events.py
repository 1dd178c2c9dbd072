"""Event flags over price series.

Comparisons are strict and a NULL operand gives ``normal`` (or 0), never NULL.
Percentiles are exact and linearly interpolated unless the approximate
variant is asked for; those bounded-memory sketches suit very long series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bars import SERIES, whole
from .features import change_runs, pct_change, rolling_zscore
from .indicators import rsi_label

BIG, NORMAL = "big_event", "normal"


def flag(cond) -> "F.Column":
    """``big_event`` where the condition is true; false or NULL gives ``normal``."""
    return F.when(cond, F.lit(BIG)).otherwise(F.lit(NORMAL))


def volume_sentiment_events(bars: DataFrame, n: int = 20, z: float = 2.0, sentiment: float = 0.8) -> DataFrame:
    """``event_flag`` is big when volume's trailing z-score > z and |social_score| > sentiment."""
    df = rolling_zscore(bars, "volume", n, "volume_z")
    return df.withColumn("event_flag", flag((F.col("volume_z") > z) & (F.abs("social_score") > sentiment)))


def indicator_events(bars_with_ind: DataFrame, keys=None) -> DataFrame:
    """RSI label, and a big event where |macd - signal| exceeds the series' macd deviation while RSI is extreme."""
    sd = F.stddev_samp("macd").over(whole(keys))
    cond = (F.abs(F.col("macd") - F.col("macd_signal")) > sd) & (F.abs(F.col("rsi") - 50) > 20)
    return bars_with_ind.withColumn("indicator_label", rsi_label()).withColumn("event_flag", flag(cond))


def tick_volatility(df: DataFrame, out: str = "tick_volatility") -> DataFrame:
    """``(high - low) / close``; NULL if any operand is NULL or close is 0."""
    return df.withColumn(out, (F.col("high") - F.col("low")) / F.when(F.col("close") != 0, F.col("close")))


def range_events(bars: DataFrame, q: float = 0.95, keys=None) -> DataFrame:
    """Big event where tick volatility exceeds the series' exact ``q`` percentile (future bars count)."""
    df = tick_volatility(bars)
    p = F.percentile("tick_volatility", q).over(whole(keys))
    return df.withColumn("event_flag", flag(F.col("tick_volatility") > p))


def range_events_approx(bars: DataFrame, q: float = 0.95, accuracy: int = 10000, keys=None) -> DataFrame:
    """As ``range_events`` but with a bounded-memory percentile sketch (rank error ~ N / accuracy)."""
    keys = keys or SERIES
    df = tick_volatility(bars)
    thr = df.groupBy(*keys).agg(F.percentile_approx("tick_volatility", q, accuracy).alias("_thr"))
    return df.join(thr, keys, "left").withColumn("event_flag", flag(F.col("tick_volatility") > F.col("_thr"))).drop("_thr")


def detect_spikes(bars: DataFrame, col: str = "volume", threshold: float = 2.0, keys=None) -> DataFrame:
    """Bars whose value is more than ``threshold`` population deviations from the series mean.

    Only bars with a value take part; ``position`` numbers them from 0 by time.
    A zero deviation is replaced by 1.
    """
    from .bars import series_window

    keys = keys or SERIES
    df = bars.where(F.col(col).isNotNull())
    w = whole(keys)
    sd = F.stddev_pop(col).over(w)
    df = (
        df.withColumn("position", (F.row_number().over(series_window(keys)) - 1).cast("bigint"))
        .withColumn("z", (F.col(col) - F.avg(col).over(w)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
    )
    return df.where(F.abs("z") > threshold)


def rating_volume_events(df: DataFrame, rating: str, q: float = 0.95, min_run: int = 0, keys=None) -> DataFrame:
    """Big event where volume exceeds the series' ``q`` percentile while a rating run is active.

    ``run`` numbers consecutive runs of the ``rating`` label (see
    ``change_runs``); a run is active when its number exceeds ``min_run``, and
    never where the rating is NULL.
    """
    df = change_runs(df, rating, "run", keys)
    p = F.percentile("volume", q).over(whole(keys))
    return df.withColumn("event_flag", flag((F.col("volume") > p) & (F.col("run") > min_run) & F.col(rating).isNotNull()))


def social_growth_events(df: DataFrame, score: str = "social_score", q: float = 0.95, z: float = 2.0, n: int = 20,
                         keys=None) -> DataFrame:
    """Big event where volume surges (trailing z > z) and the score's growth exceeds its ``q`` percentile."""
    df = rolling_zscore(df, "volume", n, "volume_z", keys)
    df = pct_change(df, score, "social_growth", keys)
    p = F.percentile("social_growth", q).over(whole(keys))
    return df.withColumn("event_flag", flag((F.col("volume_z") > z) & (F.col("social_growth") > p)))
