"""Alerts for queue items that nobody took in time, kept up to date as items and claims arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.session import run_dir
from tally.sinks.batches import read_batches, write_batch
from tally.streaming.files import AVAILABLE_NOW, MAX_FILE_AGE, with_trigger
from tally.streaming.running import newest_updates

ITEMS = "seq long, queue_name string, enqueued_at timestamp"
CLAIMS = "seq long, taken_at timestamp"
ALERTS = "seq long, queue_name string, enqueued_at timestamp, taken_at timestamp, overdue boolean"
LIMIT_SECONDS = 300


def watch_table(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """Rows of the Parquet files that land in `folder`, each file once."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def item_states(items: DataFrame, claims: DataFrame, limit_seconds: int) -> DataFrame:
    """Every item with its first take and whether it is overdue.

    Items and claims are added up by seq with sums and extremes only, so the
    order in which they arrive doesn't matter, and a claim may come first.
    """
    seen = items.withColumn("taken_at", F.lit(None).cast("timestamp")).withColumn("claims", F.lit(0))
    taken = claims.select("seq", F.lit(None).cast("string").alias("queue_name"), F.lit(None).cast("timestamp").alias("enqueued_at"),
                          "taken_at", F.lit(1).alias("claims"))
    states = seen.unionByName(taken).groupBy("seq").agg(
        F.max("queue_name").alias("queue_name"), F.max("enqueued_at").alias("enqueued_at"), F.min("taken_at").alias("taken_at"),
        F.sum("claims").alias("claims"))
    waited = F.unix_micros("taken_at") - F.unix_micros("enqueued_at")
    overdue = (F.col("claims") == 0) | F.coalesce(waited > limit_seconds * 1_000_000, F.lit(False))
    return states.where("enqueued_at IS NOT NULL").select("seq", "queue_name", "enqueued_at", "taken_at", overdue.alias("overdue"))


def start_overdue_alerts(spark: SparkSession, items: str, claims: str, output: str, checkpoint: str, trigger: str = "10 seconds",
                         limit_seconds: int = LIMIT_SECONDS, files_per_batch: int | None = None) -> StreamingQuery:
    """Watch the folders `items` and `claims`; after each batch, store what changed in the alerts below `output`.

    An item without any claim, or first taken more than `limit_seconds` after
    it was enqueued, has an alert; one whose claims all lack a time has none.
    A claim however late closes or withdraws its item's alert, so the state
    keeps one small row per item for good. A batch that runs again after a
    failure replaces what it stored.
    """
    def store(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates, output, batch_id, fold=lambda rows: newest_updates(rows, ["seq"]).where("overdue"))

    states = item_states(watch_table(spark, items, ITEMS, files_per_batch), watch_table(spark, claims, CLAIMS, files_per_batch), limit_seconds)
    writer = states.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def current_alerts(spark: SparkSession, output: str, now: datetime | None = None, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """One row per overdue item; taken_at is null while it waits.

    With `now`, items still waiting are left out until their time is up.
    """
    alerts = newest_updates(read_batches(spark, output, ALERTS), ["seq"]).where("overdue").select("seq", "queue_name", "enqueued_at", "taken_at")
    if now is None:
        return alerts
    return alerts.where(F.col("taken_at").isNotNull() | (F.unix_micros("enqueued_at") + limit_seconds * 1_000_000 < F.unix_micros(F.lit(now))))


def overdue_items(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The alerts after both stored tables have been read as streams."""
    target = target or run_dir(spark, "overdue-items")
    # A stream reads a table that is a single file only by a pattern; this one matches just its name.
    items, claims = (f"{data_dir}/{{{name}.parquet}}" for name in ("queue_items", "queue_claims"))
    start_overdue_alerts(spark, items, claims, f"{target}/alerts", f"{target}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return current_alerts(spark, f"{target}/alerts")


# Reference SQL (DuckDB dialect) over views named queue_items and queue_claims.
OVERDUE_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT seq, queue_name, enqueued_at FROM queue_items),
c AS (SELECT seq, min(taken_at) AS taken_at FROM queue_claims GROUP BY seq)
SELECT i.seq, queue_name, enqueued_at, taken_at FROM i LEFT JOIN c USING (seq)
WHERE c.seq IS NULL OR taken_at > enqueued_at + INTERVAL 5 MINUTE
"""
