"""Exact percentiles per key by distributed selection.

The built-in exact percentile gathers a key's distinct values in one task.
Here they are range-partitioned with their counts, running counts tell at
which ranks each value stands, and only the two values around the wanted rank
are picked out, so a key may have any number of values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running_by_key


def with_percentile(df: DataFrame, key: list[str], value: str, q: float, out: str) -> DataFrame:
    """Add the linearly interpolated ``q`` percentile of ``value`` over all rows of the same ``key``.

    NULL values don't count; NULL is a key like any other.  A key without values has NULL.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*key, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_by_key(counts, key, ["_value"], "_n")
    totals = ranked.groupBy(*[F.col(k).alias(f"_total_{k}") for k in key]).agg(F.sum("_n").alias("_total"))
    rank = F.lit(q) * (F.col("_total") - 1)

    def value_at(position):
        return F.max(F.when((F.col("_running") > position) & (F.col("_running") - F.col("_n") <= position), F.col("_value")))

    def same(left: str, right: str):
        return reduce(lambda a, b: a & b, [F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}")) for k in key])

    around = ranked.join(totals, same("", "_total_")).groupBy(*[F.col(k).alias(f"_of_{k}") for k in key]).agg(
        F.max(rank).alias("_rank"), value_at(F.floor(rank)).alias("_low"), value_at(F.ceil(rank)).alias("_high"))
    share = F.col("_rank") - F.floor("_rank")
    found = around.select(*[f"_of_{k}" for k in key], F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (F.ceil("_rank") - F.col("_rank")) * F.col("_low") + share * F.col("_high")).alias(out))
    return df.join(found, same("", "_of_"), "left").drop(*[f"_of_{k}" for k in key])
