"""Running row numbers and sums per key that stay parallel when one key is huge.

A window partitioned by key sends all of a key's rows to one task.  Here the
rows are instead range-partitioned on (key, order) — Spark samples the
bounds, so a hot key spreads over many partitions — and a window numbers the
rows of each (partition, key).  Each key then receives the counts
and sums of its rows in earlier partitions as offsets: one row per
(partition, key), so even the hottest key contributes only as many rows as
there are partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import storage_root


def running_by_key(df: DataFrame, key: list[str], order: list, value: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add ``_number`` (1-based position within the key, in ``order``) and, with ``value``, ``_running`` (its running sum).

    ``order`` is a list of column names or sort Columns, ending in a tie-breaker
    that makes the order total for results to be deterministic.  NULL is a key
    like any other; a NULL or NaN ``value`` adds nothing.
    """
    spark = df.sparkSession
    storage_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint fixes which partition each row is in before it is read twice.
    ranged = df.repartitionByRange(n, *key, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    amount = F.nanvl(F.coalesce(F.col(value).cast("double"), F.lit(0.0)), F.lit(0.0)) if value else F.lit(0.0)
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part", *key).agg(F.count("*").alias("_rows"), F.sum(amount).alias("_sum"))
    before = totals.select(F.col("_part").alias("_part_before"), *[F.col(k).alias(f"_key_{k}") for k in key],
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_sum_before"))
    within = Window.partitionBy("_part", *key).orderBy(*order)
    local = ranged.withColumn("_number", F.row_number().over(within))
    if value:
        local = local.withColumn("_running", F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    same = F.col("_part") == F.col("_part_before")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    out = local.join(before, same).withColumn("_number", F.col("_number") + F.col("_rows_before"))
    if value:
        out = out.withColumn("_running", F.col("_running") + F.col("_sum_before"))
    return out.select(*df.columns, "_number", *(["_running"] if value else []))
