"""Cumulative totals kept in checkpointed streaming state.

The streaming aggregation holds one state row per key; each batch emits the
keys it changed (update mode), and those updates are stored below `<output>`,
replaced if a batch is replayed. Now and then they are folded into a snapshot
of all totals, so that the current table, the newest update of each key, costs
one snapshot and the updates since.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tally.plans.arrivals import MODES, arrival_records, by_mode
from tally.plans.plays import SONG, play_records
from tally.sinks.batches import read_batches, write_batch
from tally.streaming.files import BATCH_BYTES, start_with_partitions, watch_lines, with_trigger

#: What orders the files of a batch, and the totals as they are after one of them.
FILE = ["landed_micros", "file_name"]
FILE_TOTALS = ", ".join(["country string", *[f"{m} long" for m in MODES], "landed_micros long", "file_name string"])


def newest_updates(updates: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Of every key, the values that come last by `order`."""
    values = [c for c in updates.columns if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_u"))
    return newest.select(*keys, *[F.col(f"_u.{v}").alias(v) for v in values])


def start_running_totals(totals: DataFrame, keys: Sequence[str], output: str, checkpoint: str, trigger: str,
                         state_partitions: int | None = None, order: Sequence[str] = ("batch_id",)) -> StreamingQuery:
    def store_updates(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates, output, batch_id, fold=lambda rows: newest_updates(rows, keys, order))

    writer = totals.writeStream.outputMode("update").foreachBatch(store_updates).option("checkpointLocation", checkpoint)
    return start_with_partitions(with_trigger(writer, trigger), totals.sparkSession, state_partitions)


def current_totals(spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest stored update of every key; keys are text and values whole numbers."""
    schema = ", ".join([f"{k} string" for k in keys] + [f"{v} long" for v in values])
    return newest_updates(read_batches(spark, output, schema), keys).select(*keys, *values)


def start_running_song_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                              trigger: str = "1 second", files_per_batch: int | None = None,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Plays per song over every file seen so far; a file landing twice counts twice.

    Songs are many, so the state keeps the session's shuffle partitioning
    unless `state_partitions` says otherwise. A batch takes BATCH_BYTES of the
    files that wait, or `files_per_batch` files.
    """
    recs = play_records(watch_lines(spark, landing, files_per_batch, max_bytes_per_trigger=BATCH_BYTES))
    totals = recs.groupBy(*SONG).agg(F.count(F.lit(1)).alias("plays"))
    return start_running_totals(totals, SONG, output, checkpoint, trigger, state_partitions)


def running_song_counts_rows(spark: SparkSession, output: str) -> DataFrame:
    return current_totals(spark, output, SONG, ["plays"])


def summed_by_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The totals of each country in each file, of the rows that one task reads."""
    def add_up(table: pa.Table) -> pa.Table:
        sums = table.group_by(["country", *FILE]).aggregate([(m, "sum") for m in MODES])
        return sums.select(["country", *[f"{m}_sum" for m in MODES], *FILE]).rename_columns(["country", *MODES, *FILE])

    if parts := [add_up(pa.Table.from_batches([batch])) for batch in batches if batch.num_rows]:
        yield from add_up(pa.concat_tables(parts)).to_batches()


def add_file_by_file(country: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A country's totals after each file that has it; the state keeps the last ones."""
    modes = list(MODES)
    after = pd.concat(list(parts)).groupby(FILE, as_index=False)[modes].sum()
    after[modes] = after[modes].cumsum() + (state.get if state.exists else (0,) * len(modes))
    state.update(tuple(int(total) for total in after[modes].iloc[-1]))
    after.insert(0, "country", pd.Series([country[0]] * len(after), dtype=object))
    yield after[["country", *modes, *FILE]]


def start_arrivals_by_mode(spark: SparkSession, landing: str, output: str, checkpoint: str,
                           trigger: str = "1 second", files_per_batch: int | None = None,
                           state_partitions: int | None = 4) -> StreamingQuery:
    """Per-country totals by way of entry, published as they are after every arrival file.

    However many files Spark reads together (BATCH_BYTES of those that wait, or
    `files_per_batch`), they count one after the other, in order of landing. The
    state holds one small row per country, so a few state partitions suffice at
    any input size; parsing and the sums of each file run in parallel.
    """
    lines = watch_lines(spark, landing, files_per_batch, max_bytes_per_trigger=BATCH_BYTES)
    recs = arrival_records(lines.withColumn("landed_micros", F.unix_micros("landed_at")))
    counts = [F.when(F.col("wayin") == label, F.coalesce("count", F.lit(0))).otherwise(0).cast("long").alias(m) for m, label in MODES.items()]
    sums = recs.select("country", *counts, *FILE).mapInArrow(summed_by_file, FILE_TOTALS)
    totals = sums.groupBy("country").applyInPandasWithState(
        add_file_by_file, FILE_TOTALS, ", ".join(f"{m} long" for m in MODES), "update", GroupStateTimeout.NoTimeout)
    return start_running_totals(totals, ["country"], output, checkpoint, trigger, state_partitions, ["batch_id", *FILE])


def arrivals_by_mode_rows(spark: SparkSession, output: str) -> DataFrame:
    """The totals after the last file."""
    return newest_updates(read_batches(spark, output, FILE_TOTALS), ["country"], ["batch_id", *FILE]).select("country", *MODES)
