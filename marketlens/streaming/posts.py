"""Incremental post ingest: first arrival wins, resumable without loss or duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import keep_one
from .common import job_folders, read_or_empty, run_available, table_stream

POSTS_SCHEMA = (
    "source string, id string, username string, channel string, created_at timestamp, fetched_at timestamp, "
    "seq bigint, text string, likes bigint, reposts bigint, replies bigint, media array<string>, "
    "conversation_id string, sentiment_label string, sentiment_score double"
)
STORE_COLUMNS = ["source", "id", "username", "channel", "created_at", "text", "likes", "reposts", "replies", "seq"]
STORE_SCHEMA = ("source string, id string, username string, channel string, created_at timestamp, text string, "
                "likes bigint, reposts bigint, replies bigint, seq bigint, batch_id bigint")


def merge_batch(batch: DataFrame, batch_id: int, store: str, rejects: str) -> None:
    """Merge one micro-batch: NULL ids to rejects, first arrivals to the store.

    A post is stored when its key is new or its ``seq`` is below the stored
    one's, as happens when files come out of order; ``first_arrivals`` then
    picks the lowest.

    Each batch writes its own ``batch_id=N`` folders in overwrite mode and
    compares only against earlier batches, so a replayed batch rewrites
    exactly what it wrote before.
    """
    spark = batch.sparkSession
    batch.where(F.col("id").isNull()).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")
    first = keep_one(batch.where(F.col("id").isNotNull()), ["source", "id"], "seq", "min").select(*STORE_COLUMNS)
    earlier = read_or_empty(spark, store, STORE_SCHEMA).where(F.col("batch_id") < batch_id)
    earlier = earlier.groupBy("source", "id").agg(F.min("seq").alias("_stored"))
    new = first.join(earlier, ["source", "id"], "left").where(F.col("_stored").isNull() | (F.col("seq") < F.col("_stored")))
    new.select(*STORE_COLUMNS).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")


def first_arrivals(spark: SparkSession, store: str) -> DataFrame:
    """The stored posts: per key the row with the lowest ``seq``, whatever the order of the batches."""
    return keep_one(read_or_empty(spark, store, STORE_SCHEMA), ["source", "id"], "seq", "min").select(*STORE_COLUMNS)


def stream_post_ingest(spark: SparkSession, base: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest ``posts`` as a stream into a keyed post store and return the store.

    ``folder`` holds the checkpoint, the store and the rejects; run again on
    the same folder, the job resumes where it stopped.
    """
    root = job_folders(spark, "stream_post_ingest", folder)
    store, rejects = f"{root}/store", f"{root}/rejects"
    stream = table_stream(spark, base, "posts", POSTS_SCHEMA, max_files)
    run_available(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
                  .foreachBatch(lambda df, bid: merge_batch(df, bid, store, rejects)))
    return first_arrivals(spark, store)
