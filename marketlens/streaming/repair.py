"""Live bar features corrected after late and revised bars.

The live stream computes a bar's features once, from what had arrived by then.
Here every batch recomputes the bars from the earliest one that it delivered on,
in the series it touched and no others; the newest version of a bar counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import features as ft
from ..operators.bars import BAR_KEY, SERIES, keep_one, prepare_bars
from .bars import BARS_SCHEMA, live_bar_features
from .common import job_folders, run_available, table_stream

STORE_SCHEMA = ("symbol string, resolution string, source string, ts timestamp, close double, volume double, social_score double, "
                "seq bigint, batch_id bigint")
FEATURES = ["volatility_60", "momentum", "volume_z", "event_flag"]


def bar_features(bars: DataFrame) -> DataFrame:
    """The live features of prepared bars, over all of them."""
    out = ev.volume_sentiment_events(ft.momentum(ft.rolling_volatility(bars, 60)))
    flag = F.when(F.col("event_flag") == ev.BIG, ev.BIG).otherwise("normal")
    return out.withColumnRenamed("volatility", "volatility_60").withColumn("event_flag", flag).select(*BAR_KEY, *FEATURES)


def repair_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the batch's deliveries and write the features of all bars that they may have changed.

    A bar revised to have no close gets a row without an event flag.  Both outputs
    have a folder per batch, which a replay of the batch writes again.
    """
    spark = batch.sparkSession
    columns = [name.split()[0] for name in STORE_SCHEMA.split(", ")][:-1]
    batch.select(*columns).dropDuplicates(["seq"]).write.mode("overwrite").parquet(f"{root}/deliveries/batch_id={batch_id}")
    deliveries = spark.read.schema(STORE_SCHEMA).parquet(f"{root}/deliveries").where(F.col("batch_id") <= batch_id)
    changed = deliveries.where(F.col("batch_id") == batch_id)
    first = changed.groupBy(*SERIES).agg(F.min("ts").alias("first"))
    features = bar_features(prepare_bars(deliveries.drop("batch_id").join(first.drop("first"), SERIES)))
    gone = changed.select(*BAR_KEY).distinct().join(features.select(*BAR_KEY), BAR_KEY, "left_anti")
    rows = features.join(first, SERIES).where("ts >= first").drop("first").unionByName(gone, allowMissingColumns=True)
    rows.write.mode("overwrite").parquet(f"{root}/repaired/batch_id={batch_id}")


def live_feature_repair(spark: SparkSession, base: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Features of every bar of the feed ``bars`` as they are now, and what the live stream had flagged.

    ``corrected`` marks bars whose live flag was wrong or missing.  Run again on the
    same ``folder``, both streams resume where they stopped.
    """
    root = job_folders(spark, "live_feature_repair", folder)
    live = live_bar_features(spark, base, f"{root}/live", max_files).where("event_flag is not null")
    run_available(table_stream(spark, base, "bars", BARS_SCHEMA, max_files).writeStream.option("checkpointLocation", f"{root}/checkpoint")
                  .foreachBatch(lambda df, number: repair_batch(df, number, root)))
    repaired = keep_one(spark.read.parquet(f"{root}/repaired"), BAR_KEY, "batch_id", "max").where("event_flag is not null")
    flags = live.groupBy(*BAR_KEY).agg(F.max_by("event_flag", "seq").alias("live_flag"))
    return repaired.join(flags, BAR_KEY, "left").select(*BAR_KEY, *FEATURES, "live_flag", (~F.col("live_flag").eqNullSafe(F.col("event_flag"))).alias("corrected"))
