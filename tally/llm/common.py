"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import run_dir

#: Every character that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: Spark allows a table this many buckets.
MAX_BUCKETS = 100_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` below the shared folder and read it back, so that nothing before it runs again.

    The files outlive any executor; a lost one costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, column: str, pieces: int, purpose: str) -> DataFrame:
    """Store `df` in up to `pieces` buckets by `column`; grouping the result by it reads files and shuffles nothing.

    The files lie below the shared folder and stay readable without the
    catalog entry that Spark needs to write them.
    """
    spark, name, pieces = df.sparkSession, f"{purpose}_{uuid.uuid4().hex}", min(pieces, MAX_BUCKETS)
    writer = df.repartition(pieces, column).write.bucketBy(pieces, column).option("compression", "zstd")
    writer.option("path", run_dir(spark, purpose)).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return found


def parts(spark: SparkSession) -> int:
    """How many pieces the session deals data into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unit_interval(*cols: Column) -> Column:
    """A repeatable number strictly between 0 and 1 drawn from the hash of `cols`."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") + 0.5) / float(1 << 53)


def id_key(id_col: str) -> Column:
    """The row id as text, with a null id as a value of its own, so that joins keep such rows."""
    return F.coalesce(F.col(id_col).cast("string"), F.lit("null"))


def text_key(id_col: str, text_col: str) -> Column:
    """A hash of the row's id and text, for draws that tell rows without an id apart."""
    return F.xxhash64(id_key(id_col), F.coalesce(F.col(text_col), F.lit("")))


def whole_rows(docs: DataFrame) -> Column:
    """All columns of `docs` as one, `row`, for a task that hands rows on with columns of its own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def row_texts(batch: pa.RecordBatch, text_col: str) -> pa.Array:
    """The texts within a batch's `row` as UTF-8 bytes, so that no text is sent to a task twice."""
    return batch.column("row").field(text_col).cast(pa.binary())


def row_columns(docs: DataFrame, made: list[str]) -> list[Column]:
    """The columns of `docs` out of `row`, but for those that columns named in `made` replace."""
    return [F.col(f"row.`{c}`") for c in docs.columns if c not in made]


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join each of `rows` with the row of `groups` that shares its `keys`, however many rows one group has.

    `size` holds how many rows a group has. Fewer than a thousand groups can
    have over a thousandth of all rows each, so those are broadcast and their
    rows stay where they are; the rest are joined by a shuffle. Keys have no
    nulls. Both sides are read twice, so they should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) * 1000 > total))
    others = rows.join(hot.select(*keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(groups.where(F.col(size) * 1000 <= total), keys))


def crc_fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo `folds`; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds))
