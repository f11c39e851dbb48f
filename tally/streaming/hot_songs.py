"""The most played songs of each newly landed play file.

Counts are per file and never carry over, so they are computed inside
foreachBatch with ordinary batch operators (a streaming aggregation would be
cumulative). The rows of the files that Spark reads together go to
`<output>/batch_id=<id>`, replaced if they are read again after a failure, so
the output holds every file once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.plans.plays import SONG, hot_songs_of, play_records, song_line
from tally.sinks.tables import hadoop_fs
from tally.streaming.files import BATCH_BYTES, start_with_partitions, watch_lines, with_trigger

ELLIPSIS = "..."
STORED = "file_name string, pos int, song_title string, artist_name string, plays long, text string"


def console_lines(ranked_rows, k: int) -> list[str]:
    """The printed lines of one batch from its first k + 1 ranked rows."""
    lines = [r.text for r in ranked_rows[:k]]
    if len(ranked_rows) > k:
        lines.append(ELLIPSIS)
    return lines


def print_batch(batch_id: int, lines: list[str]) -> None:
    if lines:
        rule = "-" * 43
        print(f"{rule}\nBatch: {batch_id}, time: {datetime.now():%Y-%m-%d %H:%M:%S}\n{rule}")
        print("\n".join(lines))


def start_hot_songs(spark: SparkSession, landing: str, output: str, checkpoint: str, k: int = 10,
                    trigger: str = "1 second", files_per_batch: int | None = 1, by_file: bool = True,
                    printer: Callable[[int, list[str]], None] | None = print_batch,
                    batch_partitions: int | None = None) -> StreamingQuery:
    """Start the stream; each batch stores its top k (+1 marker row) and prints its top k.

    With `by_file` every landed file is ranked, stored and printed on its own,
    in order of landing, however many files are read together. What is printed
    is read from the stored rows, so at most k + 1 rows per file reach the
    driver. Where files land faster than one a trigger,
    or many wait, let `files_per_batch` be None: then BATCH_BYTES of files are
    read together. Without `by_file`, rows are ranked over whatever files the
    trigger interval collected. A batch of a few files needs only a few shuffle
    partitions; by default 4 per file when the batch size is fixed, else the
    session's setting.
    """
    if batch_partitions is None and files_per_batch:
        batch_partitions = 4 * files_per_batch
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("landed_at", "timestamp"), ("file_name", "string"))]
    group = F.struct("landed_at", "file_name") if by_file else F.struct(*nothing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        recs = play_records(batch).withColumn("_from", group)
        ranked = hot_songs_of(recs, "_from", k + 1).withColumn("text", song_line(*[F.col(c) for c in SONG], F.col("plays")))
        stored = f"{output}/batch_id={batch_id}"
        ranked.select("_from.*", "pos", *SONG, "plays", "text").write.mode("overwrite").parquet(stored)
        if printer is not None:
            lines = spark.read.schema(f"landed_at timestamp, {STORED}").parquet(stored).orderBy("landed_at", "file_name", "pos")
            for _, rows in groupby(lines.toLocalIterator(), key=lambda r: (r.landed_at, r.file_name)):
                printer(batch_id, console_lines(list(rows), k))

    writer = (
        watch_lines(spark, landing, files_per_batch, max_bytes_per_trigger=BATCH_BYTES if by_file else None)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start_with_partitions(with_trigger(writer, trigger), spark, batch_partitions)


def stored_batches(spark: SparkSession, output: str) -> DataFrame:
    """What all batches below `output` stored, each row with its batch_id; no rows before the first batch."""
    fs, path, _ = hadoop_fs(spark, output)
    schema = f"{STORED}, batch_id long"
    return spark.read.schema(schema).parquet(output) if fs.exists(path) else spark.createDataFrame([], schema)


def hot_songs_rows(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Stored top-k rows of every batch: file_name, pos, song_title, artist_name, plays."""
    return stored_batches(spark, output).where(F.col("pos") <= k).select("file_name", "pos", *SONG, "plays")


def console_rows(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """What each batch printed: line_no 1..k are songs, line k + 1 is the ellipsis."""
    stored = stored_batches(spark, output)
    text = F.when(F.col("pos") <= k, F.col("text")).otherwise(F.lit(ELLIPSIS))
    return stored.select("file_name", F.col("pos").alias("line_no"), text.alias("text"))


def trigger_batches(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Stored rows of the per-trigger form: batch_id, pos, song_title, artist_name, plays."""
    return stored_batches(spark, output).where(F.col("pos") <= k).select(
        "batch_id", "pos", *SONG, "plays"
    )
