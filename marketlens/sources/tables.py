"""Reading and writing the stored tables (one Parquet dataset per table)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, storage_root

READ_SETTING = "marketlens.tables"


def landed_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy scan of table ``name`` as it was landed, ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Lazy scan of table ``name`` of the tables in ``base``, which every job reads through.

    A session that sets ``marketlens.tables`` to ``current`` reads the current
    version of each table that has one (see ``sources.store``); otherwise, and for
    tables without one, the landed table is read.  Later ``select``/``where`` calls
    are pruned and pushed into the Parquet reader by the optimizer; ``columns``
    narrows the scan explicitly.
    """
    versions = []
    if spark.conf.get(READ_SETTING, "landed") == "current":
        versions = matching_paths(spark, f"{table_folder(spark, base, name, 'versions')}/*/_SUCCESS")
    if versions:
        df = spark.read.parquet(max(path.removesuffix("/_SUCCESS") for path in versions))
    else:
        df = landed_table(spark, base, name)
    return df.select(*columns) if columns else df


def table_folder(spark: SparkSession, base: str, table: str, kind: str) -> str:
    """Folder for what jobs derive from ``table`` of the landed tables in ``base``."""
    scope = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    return f"{storage_root(spark)}/marketlens/{kind}/{scope}/{table}"


def matching_paths(spark: SparkSession, path: str) -> list[str]:
    """Files and folders that match ``path``, which may hold wildcards, in any store Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(place)
    return sorted(status.getPath().toString() for status in found or [])


def path_matches(spark: SparkSession, path: str) -> bool:
    """True when a file or folder matches ``path``."""
    return len(matching_paths(spark, path)) > 0


def write_version(df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of a table and return a scan of that version.

    A merge never overwrites its own input: each run writes a fresh folder under
    the shared storage root and readers switch to it.  Reading the written files
    back also cuts the lineage, so a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``; an empty frame writes nothing new."""
    df.write.mode("append").parquet(path)
