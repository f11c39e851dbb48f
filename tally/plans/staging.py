"""Moving datasets between storage locations: copies, transcoding and round trips.

Copies are record-level and parallel (read, then write in the target
format), not byte copies of single files; every location is an explicit URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import run_dir
from tally.sinks.encoded import read_encoded_lines, write_encoded_lines
from tally.sources.tables import read_table, table_path


def copy_dataset(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "errorifexists",
                 options: dict | None = None) -> None:
    """Write `df` to `target` in `fmt`; creates the folder, fails if present unless mode says otherwise."""
    df.write.format(fmt).mode(mode).options(**(options or {})).save(target)


def read_dataset(spark: SparkSession, source: str, fmt: str, schema: str | None = None,
                 options: dict | None = None) -> DataFrame:
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    return reader.load(source)


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Multiset equality, checked in both directions."""
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def stage_round_trip(spark: SparkSession, data_dir: str, staging: str | None = None,
                     output: str | None = None, encoding: str = "UTF-16BE") -> DataFrame:
    """Import arrival lines to staging, rewrite them there as encoded text,
    export that copy to `output` and return what is read back from it."""
    root = run_dir(spark, "round-trip")
    staging = staging or f"{root}/staging"
    output = output or f"{root}/output"
    source = read_table(spark, data_dir, "arrival_lines")
    ddl = schema_ddl(source)
    copy_dataset(source, f"{staging}/imported", "parquet", mode="overwrite")
    staged = read_dataset(spark, f"{staging}/imported", "parquet", ddl)
    # One JSON record a line: line breaks, quotes and nulls inside values survive, and the
    # file is decoded before it is cut into lines, so no character can look like a line end.
    text = staged.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    write_encoded_lines(text, "line", f"{staging}/encoded", encoding)
    lines = read_encoded_lines(spark, f"{staging}/encoded", encoding)
    encoded = lines.select(F.from_json("line", ddl).alias("row")).select("row.*")
    copy_dataset(encoded, f"{output}/exported", "parquet")
    return read_dataset(spark, f"{output}/exported", "parquet", ddl)


def import_dataset(spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "orc",
                   overwrite: bool = False) -> DataFrame:
    """Copy the play lines into shared storage in another format and read them back.

    The target folder is created; an existing one is an error unless `overwrite`.
    """
    target = target or f"{run_dir(spark, 'import')}/play_lines.{fmt}"
    source = read_table(spark, data_dir, "play_lines")
    copy_dataset(source, target, fmt, "overwrite" if overwrite else "errorifexists")
    return read_dataset(spark, target, fmt, schema_ddl(source))


class CopyMismatchError(RuntimeError):
    """An exported copy does not hold the same rows as its source."""


def export_dataset(spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Copy the cell writes out to `target`, leave the source in place, verify both ways."""
    target = target or f"{run_dir(spark, 'export')}/cell_puts.{fmt}"
    source = spark.read.parquet(table_path(data_dir, "cell_puts"))
    copy_dataset(source, target, fmt)
    copied = read_dataset(spark, target, fmt, schema_ddl(source))
    if not same_rows(source, copied):
        raise CopyMismatchError(f"{target} differs from its source")
    return copied


def write_encoded(spark: SparkSession, data_dir: str, target: str | None = None,
                  encoding: str = "UTF-16BE") -> DataFrame:
    """Write the play lines as UTF-16BE text (no byte-order mark) and read them back."""
    target = target or f"{run_dir(spark, 'encoded')}/play_lines"
    write_encoded_lines(read_table(spark, data_dir, "play_lines"), "line", target, encoding)
    return read_encoded_lines(spark, target, encoding)


# Reference SQL (DuckDB dialect): a round trip returns its input unchanged.
STAGE_ROUND_TRIP_SQL = "SELECT line_id, file_name, line_no, line FROM arrival_lines"
