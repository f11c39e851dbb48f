"""Every past state of the wide tables' rows, with the period it held."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.numbering import BUCKET, previous_value, range_bounds, range_count, with_range_bucket
from tally.plans.cells import known_pair, puts
from tally.plans.wide import FAMILIES
from tally.session import run_dir
from tally.sinks.tables import saved

ROW = ["table_name", "row_key"]
QUALIFIERS = sum(FAMILIES.values(), [])


def cells_written(put_rows: DataFrame) -> DataFrame:
    """One row per row key and instant, with what was written to each cell then, or null where nothing was."""
    written = [
        F.max(F.when((F.col("family") == family) & (F.col("qualifier") == q), F.struct("put_id", "value"))).alias(q)
        for family, columns in FAMILIES.items() for q in columns
    ]
    return put_rows.where(known_pair()).groupBy(*ROW, "written_at").agg(*written)


def row_changes(written: DataFrame, ranges: int | None = None) -> DataFrame:
    """The instants at which a row's cells changed, with all cell texts from then on.

    Time is cut into ranges. Each range of a row starts from the last writes
    before it, so a row with very many writes is worked on by many tasks.
    """
    bounds = range_bounds(written, "written_at", range_count(written, ranges))
    rows = with_range_bucket(written, "written_at", bounds)
    last = rows.groupBy(*ROW, BUCKET).agg(*[F.max_by(q, F.when(F.col(q).isNotNull(), F.col("written_at"))).alias(q) for q in QUALIFIERS])
    earlier = Window.partitionBy(*ROW).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    opening = last.select(*ROW, BUCKET, F.lit(None).cast("timestamp").alias("written_at"),
                          *[F.last(q, ignorenulls=True).over(earlier).alias(q) for q in QUALIFIERS])
    in_time = Window.partitionBy(*ROW, BUCKET).orderBy(F.asc_nulls_first("written_at"))
    texts = [F.decode(F.last(q, ignorenulls=True).over(in_time)["value"], "UTF-8").alias(q) for q in QUALIFIERS]
    states = rows.unionByName(opening).select(*ROW, BUCKET, "written_at", F.struct(*texts).alias("state"))
    changed = states.withColumn("_before", F.lag("state").over(in_time)).where("written_at IS NOT NULL AND NOT (state <=> _before)")
    return changed.select(*ROW, F.col("written_at").alias("valid_from"), "state")


def has_cells(state: str) -> Column:
    return F.coalesce(*[F.col(f"{state}.{q}") for q in QUALIFIERS]).isNotNull()


def wide_row_history(spark: SparkSession, data_dir: str, target: str | None = None, ranges: int | None = None) -> DataFrame:
    """Write one row per period in which a wide row stayed the same to `<target>/history`, and return them.

    A period ends where valid_to says, exclusively; null means that it lasts.
    Writes with the same written_at take effect together, the last put_id of a
    cell winning, in whatever order they arrived. Writes that change nothing
    start no period, and while all its cells are deleted a row has none.
    """
    target = target or run_dir(spark, "row-history")
    changes = saved(row_changes(saved(cells_written(puts(spark, data_dir)), f"{target}/written"), ranges), f"{target}/changes")
    # Seen backwards in time, the next change is the previous one.
    followed = previous_value(changes.withColumn("_back", -F.unix_micros("valid_from")), "_back", by=ROW, name="_next", ranges=ranges)
    families = [F.struct(*[F.col(f"state.{q}") for q in columns]).alias(family) for family, columns in FAMILIES.items()]
    return saved(followed.where(has_cells("state")).select(
        *ROW, "valid_from", F.timestamp_micros(-F.col("_next")).alias("valid_to"), *families), f"{target}/history")


def rows_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """The wide rows as they were at `instant`."""
    at = F.lit(instant).cast("timestamp")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select(*ROW, *FAMILIES)


def _cell(family: str, qualifier: str) -> str:
    return f"{qualifier} := max(CASE WHEN family = '{family}' AND qualifier = '{qualifier}' THEN decode(value) END)"


# Reference SQL (DuckDB dialect) over a view named cell_puts.
WIDE_ROW_HISTORY_SQL = f"""
WITH k AS (
  SELECT * FROM cell_puts WHERE (family = 'origin' AND qualifier IN ('continent', 'country'))
                             OR (family = 'entry' AND qualifier IN ('state', 'wayin', 'year', 'month', 'count'))
), i AS (SELECT DISTINCT table_name, row_key, written_at AS t FROM k),
c AS (
  SELECT table_name, row_key, t, family, qualifier, value FROM i JOIN k USING (table_name, row_key) WHERE written_at <= t
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, t, family, qualifier ORDER BY written_at DESC, put_id DESC) = 1
), s AS (
  SELECT table_name, row_key, t, count(value) > 0 AS live,
         struct_pack({', '.join(_cell('origin', q) for q in FAMILIES['origin'])}) AS origin,
         struct_pack({', '.join(_cell('entry', q) for q in FAMILIES['entry'])}) AS entry
  FROM c GROUP BY table_name, row_key, t
), d AS (
  SELECT *, lag((live, origin, entry)) OVER w IS DISTINCT FROM (live, origin, entry) AS changed FROM s
  WINDOW w AS (PARTITION BY table_name, row_key ORDER BY t)
), p AS (SELECT *, lead(t) OVER (PARTITION BY table_name, row_key ORDER BY t) AS valid_to FROM d WHERE changed)
SELECT table_name, row_key, t AS valid_from, valid_to, origin, entry FROM p WHERE live
"""
