"""Lasting tables that jobs add to, run after run.

Each job adds to its own folder under the shared root, named after the landed
tables' folder, so a second run finds what the first one stored.  No stored
file is ever rewritten.  ``refresh_table`` merges the landed table with what
all jobs have added, by the one rule that ``TABLES`` gives for it, and writes the
result as the table's next version.  Every job reads the current versions in a
session that sets ``marketlens.tables`` to ``current``.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import keep_one
from .tables import append_rows, landed_table, matching_paths, path_matches, table_folder, write_version


class TableRule(NamedTuple):
    """How added rows meet stored ones: by which key, who wins, and what a row lacks by default."""

    key: tuple[str, ...]
    latest: bool = False
    defaults: dict[str, str] = {}


TABLES = {
    "gas_prices": TableRule(("ts",)),
    "posts": TableRule(("source", "id")),
    "news": TableRule(("url",), defaults={"source": "newswire"}),
    "indicators": TableRule(("series", "entity", "ts", "source"), defaults={"unit": "", "frequency": ""}),
    "bars": TableRule(("symbol", "ts", "source"), latest=True, defaults={"resolution": "1d", "asset_type": "mixed"}),
    "option_quotes": TableRule(("symbol", "option_type", "expiration", "strike"), latest=True),
}


def stored_path(spark: SparkSession, base: str, table: str, job: str) -> str:
    """Folder of the rows that ``job`` has added to ``table`` of the landed tables in ``base``."""
    return f"{table_folder(spark, base, table, 'tables')}/{job}"


def without_keys(rows: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key ``held`` lacks; NULL equals NULL.

    Keys are compared as one struct, in which NULLs are equal, so that the
    distinct keys are joined where they were collected, without a second shuffle.
    """
    keys = held.select(F.struct(*key).alias("_held")).distinct()
    return rows.join(keys, F.struct(*[rows[k] for k in key]) == keys["_held"], "left_anti")


def add_to_table(rows: DataFrame, base: str, table: str, job: str, key: list[str]) -> DataFrame:
    """Add to ``table`` the rows whose ``key`` is not stored yet; return all of ``rows``.

    With ``seq`` in the key every new delivery is stored, so that the latest
    can win; without it the stored row stays.  Rows whose key the landed table
    holds are added only where the latest delivery wins.  ``rows`` is written
    once and read back, so the job's own work is not repeated.
    """
    spark = rows.sparkSession
    batch = write_version(rows, f"batches/{job}")
    path = stored_path(spark, base, table, job)
    new = without_keys(batch, spark.read.schema(batch.schema).parquet(path), key) if path_matches(spark, path) else batch
    rule = TABLES.get(table)
    if rule and not rule.latest and path_matches(spark, f"{base.rstrip('/')}/{table}.parquet"):
        new = without_keys(new, landed_table(spark, base, table), list(rule.key))
    append_rows(new, path)
    return batch


def added_rows(spark: SparkSession, base: str, table: str, like: DataFrame | None) -> DataFrame | None:
    """What all jobs have added to ``table``, one row per key, in the columns and types of ``like``."""
    rule, parts = TABLES[table], []
    for path in matching_paths(spark, stored_path(spark, base, table, "*")):
        rows = spark.read.parquet(path)
        order = F.struct(*[F.col(c).cast("bigint") if c in rows.columns else F.lit(0).cast("bigint").alias(c) for c in ("seq", "pos")])
        if like is not None:
            rows = rows.withColumns({c: F.lit(rule.defaults.get(c)) for c in like.columns if c not in rows.columns})
            columns = [F.coalesce(c, F.lit(rule.defaults[c])) if c in rule.defaults else F.col(c) for c in like.columns]
            rows = rows.select(order.alias("_order"), *[value.cast(like.schema[c].dataType).alias(c) for c, value in zip(like.columns, columns)])
        else:
            rows = rows.withColumn("_order", order)
        parts.append(rows.where(" and ".join(f"{k} is not null" for k in rule.key)))
    if not parts:
        return None
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return keep_one(every, list(rule.key), "_order", "max" if rule.latest else "min").drop("_order")


def refresh_table(spark: SparkSession, base: str, table: str) -> None:
    """Write the next version of ``table``: its landed rows and all added ones under the table's rule.

    Both only ever grow, so their number of rows names the version, and nothing is
    written when nothing was added.
    """
    landed = landed_table(spark, base, table) if path_matches(spark, f"{base.rstrip('/')}/{table}.parquet") else None
    added = added_rows(spark, base, table, landed)
    if added is None:
        return
    count = sum(spark.read.parquet(path).count() for path in matching_paths(spark, stored_path(spark, base, table, "*")))
    count += landed.count() if landed is not None else 0
    path = f"{table_folder(spark, base, table, 'versions')}/{count:020d}"
    if path_matches(spark, f"{path}/_SUCCESS"):
        return
    key = list(TABLES[table].key)
    if landed is None:
        merged = added
    elif TABLES[table].latest:
        merged = without_keys(landed, added, key).unionByName(added)
    else:
        merged = landed.unionByName(without_keys(added, landed, key))
    merged.write.mode("overwrite").parquet(path)
