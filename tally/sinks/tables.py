"""Tables that are replaced whole, and state tables kept as numbered versions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back, so that nothing before it runs again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, name: str, location: str, codec: str = "none",
                  sort_key: str | None = None) -> int:
    """Drop table `name`, then store `df` as it, uncompressed unless `codec` says otherwise.

    Rows are range-partitioned and sorted by `sort_key` so each file holds a
    contiguous key range. The row count comes from an observation on the
    write itself (the last step), so it is the number of rows stored.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if sort_key:
        df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    seen = Observation(f"load_{name}")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.format("parquet").mode("overwrite").option("compression", codec).option("path", location).saveAsTable(name)
    return int(seen.get["rows"])


def append_rows(df: DataFrame, name: str, sort_key: str | None = None) -> int:
    """Append `df` to the existing table `name`, key-ordered within each file; returns rows stored."""
    if sort_key:
        df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    seen = Observation(f"append_{name}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").insertInto(name)
    return int(seen.get["rows"])


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def versions(spark: SparkSession, root: str) -> tuple[int | None, int]:
    """(latest committed version, highest version folder seen) under a versioned root."""
    fs, hpath, jvm = hadoop_fs(spark, root)
    if not fs.exists(hpath):
        return None, 0
    committed, highest = None, 0
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        number = int(name.split("=", 1)[1])
        highest = max(highest, number)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            committed = number if committed is None else max(committed, number)
    return committed, highest


def committed_folders(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """The folders `<root>/<name>=<number>` that were written completely, by number."""
    fs, hpath, jvm = hadoop_fs(spark, root)
    found = [status.getPath() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    committed = {
        int(path.getName().split("=", 1)[1]): path.toString()
        for path in found
        if path.getName().startswith(f"{name}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))
    }
    return dict(sorted(committed.items()))


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of every committed version under `root`, oldest first."""
    return committed_folders(spark, root, "version")


def read_folders(spark: SparkSession, paths: Iterable[str], schema: str) -> DataFrame:
    """The rows stored in `paths`, or none if there are no paths."""
    paths = list(paths)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def bucket_count(spark: SparkSession, root: str, wanted: int) -> int:
    """The bucket count of the bucketed state under `root`, fixed by its first write.

    The count is kept as an empty `buckets=N` folder beside the versions, so a
    later writer that asks for another count still files cells where readers
    look for them.
    """
    fs, hpath, jvm = hadoop_fs(spark, root)
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("buckets="):
                return int(name.split("=", 1)[1])
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(hpath, f"buckets={wanted}"))
    return wanted


def latest_bucket_paths(spark: SparkSession, root: str, only: list[int] | None = None) -> list[str]:
    """For every bucket (or those in `only`), the folder of the newest committed version that wrote it."""
    fs, _, jvm = hadoop_fs(spark, root)
    wanted = None if only is None else set(only)
    newest: dict[int, str] = {}
    for version in committed_versions(spark, root).values():
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("bucket="):
                bucket = int(name.split("=", 1)[1])
                if wanted is None or bucket in wanted:
                    newest[bucket] = status.getPath().toString()
    return [newest[b] for b in sorted(newest)]


def read_latest_buckets(spark: SparkSession, root: str, schema: str, only: list[int] | None = None) -> DataFrame:
    """The current bucketed state (or the buckets in `only`), or an empty frame of `schema`."""
    return read_folders(spark, latest_bucket_paths(spark, root, only), schema)


def write_next_buckets(df: DataFrame, root: str, bucket_col: str = "bucket") -> int:
    """Store the buckets present in `df` as the next version; other buckets stay where they are.

    Rows should already be partitioned so that a task holds few buckets.
    Readers switch once the version's _SUCCESS marker exists.
    """
    _, highest = versions(df.sparkSession, root)
    number = highest + 1
    df.write.mode("errorifexists").partitionBy(bucket_col).parquet(f"{root}/version={number}")
    return number
