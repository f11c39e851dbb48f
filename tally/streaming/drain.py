"""Incremental, exactly-once ingest of landed queue items into a target table.

Each run reads only files that landed since the previous run (the checkpoint
lists them), drops items whose seq is already in the target or repeated in
the batch, appends the rest and stops. A batch replayed after a failure finds
its items already stored and adds nothing.

The target is partitioned by seq block, and a batch compares itself only with
the blocks its own items fall in, so its cost follows the batch, not the
whole target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sinks.tables import hadoop_fs
from tally.streaming.files import MAX_FILE_AGE

ITEM_SCHEMA = (
    "seq bigint, queue_name string, producer_id bigint, producer_seq bigint, payload int, enqueued_at timestamp"
)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return fs.exists(hpath)


BLOCK = "seq_block"


def drain_once(spark: SparkSession, landing: str, target: str, checkpoint: str,
               files_per_batch: int | None = None, schema: str = ITEM_SCHEMA, key: str = "seq",
               block_size: int = 1_000_000) -> int:
    """Move every newly landed item into `target` once, then stop; returns batches run."""
    ran = []

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates([key]).withColumn(BLOCK, F.floor(F.col(key) / block_size).cast("long"))
        if _exists(spark, target):
            stored = spark.read.schema(f"{schema}, {BLOCK} bigint").parquet(target).select(BLOCK, key)
            touched = stored.join(fresh.select(BLOCK).distinct(), BLOCK, "left_semi")
            fresh = fresh.join(touched, [BLOCK, key], "left_anti")
        fresh.repartition(BLOCK).write.mode("append").partitionBy(BLOCK).parquet(target)
        ran.append(batch_id)

    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(ran)


def drained(spark: SparkSession, target: str, schema: str = ITEM_SCHEMA) -> DataFrame:
    columns = [part.split()[0] for part in schema.split(",")]
    return spark.read.schema(f"{schema}, {BLOCK} bigint").parquet(target).select(*columns)
