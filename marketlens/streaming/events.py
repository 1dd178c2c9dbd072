"""Event routing: log each incoming event once, then hand it to its type's handlers in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import keep_one
from .common import job_folders, read_or_empty, run_available, table_stream

PAYLOADS_SCHEMA = "source string, entity string, fetched_at timestamp, seq bigint, body string"
LOG_SCHEMA = "seq bigint, type string, entity string, ts timestamp, body string, batch_id bigint"
DISPATCH_SCHEMA = "seq bigint, type string, handler string, position int, batch_id bigint"


def default_handlers():
    """Handlers by event type, in registration order: gas snapshots, news and wallet events are normalised."""
    from ..plans.ingest import gas_rows, news_rows, wallet_flow_rows

    return [
        ("gas_snapshot", "gas_prices", gas_rows),
        ("newswire", "news_articles", news_rows),
        ("wallet_events", "wallet_flows", wallet_flow_rows),
    ]


def route_batch(batch: DataFrame, batch_id: int, root: str, handlers) -> None:
    """Log the batch's new events once, then run each matching handler on them in registration order."""
    spark = batch.sparkSession
    logged = read_or_empty(spark, f"{root}/log", LOG_SCHEMA).where(F.col("batch_id") < batch_id).select("seq")
    events = keep_one(batch, ["seq"], ["fetched_at", "source"], "min").join(logged, "seq", "left_anti").checkpoint()
    events.select("seq", F.col("source").alias("type"), "entity", F.col("fetched_at").alias("ts"), "body").write.mode(
        "overwrite").parquet(f"{root}/log/batch_id={batch_id}")
    dispatch = []
    for position, (etype, name, fn) in enumerate(handlers):
        mine = events.where(F.col("source") == etype)
        fn(mine).write.mode("overwrite").parquet(f"{root}/handlers/{name}/batch_id={batch_id}")
        dispatch.append(mine.select("seq", F.col("source").alias("type"), F.lit(name).alias("handler"),
                                    F.lit(position).alias("position")))
    if dispatch:
        out = dispatch[0]
        for d in dispatch[1:]:
            out = out.unionByName(d)
        out.write.mode("overwrite").parquet(f"{root}/dispatch/batch_id={batch_id}")


def event_routing(spark: SparkSession, base: str, handlers=None, folder: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Stream saved responses as events; returns one row per (event, handler) dispatch, in handler order."""
    handlers = handlers if handlers is not None else default_handlers()
    root = job_folders(spark, "event_routing", folder)
    stream = table_stream(spark, base, "payloads", PAYLOADS_SCHEMA, max_files)
    run_available(stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
                  .foreachBatch(lambda df, bid: route_batch(df, bid, root, handlers)))
    return read_or_empty(spark, f"{root}/dispatch", DISPATCH_SCHEMA).drop("batch_id")
