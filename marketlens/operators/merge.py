"""Keyed merges of a batch into a stored table (first wins, last wins, update)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bars import keep_one


def merge_keep_first(stored: DataFrame, batch: DataFrame, key: list[str], order="seq") -> DataFrame:
    """Rows of ``batch`` to append: keys not stored yet, the first arrival of each.

    Stored rows always win, so re-running a batch appends nothing (idempotent).
    The batch is reduced map-side per key before the anti join.
    """
    first = keep_one(batch, key, order, "min").select(*batch.columns)
    return first.join(stored.select(*key).distinct(), key, "left_anti")


def merge_keep_last(stored: DataFrame, batch: DataFrame, key: list[str], order) -> DataFrame:
    """The merged table: per key the latest arrival replaces the whole stored row.

    ``order`` ranks rows with the batch above stored rows; a column the winner
    lacks is NULL rather than filled from the loser.
    """
    both = stored.unionByName(batch, allowMissingColumns=True)
    return keep_one(both, key, order, "max").select(*both.columns)


def update_by_key(table: DataFrame, updates: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` on rows matching an update; unmatched updates change nothing."""
    upd = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = table.join(upd, key, "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in table.columns]
    extra = [F.col(f"_new_{c}").alias(c) for c in columns if c not in table.columns]
    return joined.select(*out, *extra)
