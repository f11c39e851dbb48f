"""Gapless numbering and ordered scans that stay parallel on skewed groups.

A plain `row_number()` over a whole table, or over one huge group, runs in a
single task. Here the numeric order column is cut into value ranges with
about equally many rows (borders from approximate quantiles), as many as the
session has shuffle partitions, whatever the size of the table. Each range is
numbered or scanned in its own task, and a small per-range table of counts or
maxima, one row per (group, range), carries the result across range borders.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.session import ensure_checkpoint_dir

BUCKET = "_range"


def range_count(df: DataFrame, ranges: int | None) -> int:
    """How many ranges to cut: `ranges`, or as many as the session has shuffle partitions."""
    return max(1, ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def range_bounds(df: DataFrame, order_col: str, ranges: int) -> list[float]:
    """Borders that cut `order_col` into up to `ranges` value ranges of about equally many rows."""
    if ranges < 2:
        return []
    probabilities = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probabilities, 4 * ranges)).first()[0]
    return sorted({float(b) for b in found or []})


def with_range_bucket(df: DataFrame, order_col: str, bounds: Sequence[float]) -> DataFrame:
    """Add column `_range`: the value range of `order_col` given its borders."""
    if not bounds:
        return df.withColumn(BUCKET, F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    tmp = "_order_as_double"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET, handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(order_col).cast("double"))
    )
    return out.drop(tmp)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def number_rows(df: DataFrame, order_col: str, by: Sequence[str] = (), name: str = "pos",
                ranges: int | None = None, borders_from: DataFrame | None = None) -> DataFrame:
    """Number rows 1, 2, ... without gaps by ascending `order_col` within each group.

    `order_col` must be unique within a group and numeric. Null group keys
    form one group. Range borders are taken from `borders_from` if given: a
    table with about the same values that is cheaper to read than `df`.
    """
    by = list(by)
    bounds = range_bounds(df if borders_from is None else borders_from, order_col, range_count(df, ranges))
    bucketed = with_range_bucket(df, order_col, bounds)
    counts = bucketed.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    keys = [*by, BUCKET]
    joined = bucketed.join(offsets, _null_safe_on(bucketed, offsets, keys), "inner").select(
        bucketed["*"], offsets["_offset"]
    )
    inside = Window.partitionBy(*keys).orderBy(order_col)
    return joined.withColumn(name, (F.row_number().over(inside) + F.col("_offset")).cast("long")).drop(
        "_offset", BUCKET
    )


def previous_value(df: DataFrame, order_col: str, by: Sequence[str] = (), name: str = "previous",
                   ranges: int | None = None, borders_from: DataFrame | None = None) -> DataFrame:
    """Add the next-smaller `order_col` value of the same group (null for the first row)."""
    by = list(by)
    bounds = range_bounds(df if borders_from is None else borders_from, order_col, range_count(df, ranges))
    bucketed = with_range_bucket(df, order_col, bounds)
    last = bucketed.groupBy(*by, BUCKET).agg(F.max(order_col).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*by).orderBy(BUCKET))).drop("_last")
    keys = [*by, BUCKET]
    joined = bucketed.join(carried, _null_safe_on(bucketed, carried, keys), "inner").select(
        bucketed["*"], carried["_carry"]
    )
    inside = Window.partitionBy(*keys).orderBy(order_col)
    return joined.withColumn(name, F.coalesce(F.lag(order_col).over(inside), F.col("_carry"))).drop(
        "_carry", BUCKET
    )


def with_sorted_ranges(df: DataFrame, sort_cols: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add column `_range`: the index of a contiguous range of `sort_cols` (any orderable types).

    Spark's range partitioner picks the borders; the result is checkpointed to
    shared storage so every later use sees the same range ids, even after a
    lost executor forces a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(range_count(df, ranges), *[F.asc_nulls_last(c) for c in sort_cols])
    return ranged.withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True)


def larger_before(ranks: np.ndarray) -> np.ndarray:
    """For every element of an arrangement of 0..n-1, how many elements before it are larger.

    Two elements are told apart at the highest bit in which they differ, so
    each bit counts, among elements equal in all higher bits, the set ones
    before every unset one.
    """
    found = np.zeros(len(ranks), np.int64)
    for bit in range(len(ranks).bit_length()):
        order = np.argsort(ranks >> (bit + 1), kind="stable")
        group, is_set = ranks[order] >> (bit + 1), (ranks[order] >> bit) & 1
        seen = np.concatenate([[0], np.cumsum(is_set)])
        found[order] += np.where(is_set == 0, seen[:-1] - seen[np.searchsorted(group, group)], 0)
    return found


def _count_within(rows: pa.Table, place_col: str, name: str) -> pa.Table:
    """Add how many of `rows` have a greater place and an earlier time."""
    place, time = rows[place_col].to_numpy(), rows["_time"].to_numpy()
    order = np.argsort(place, kind="stable")
    order = order[np.argsort(time[order], kind="stable")]
    ranks, found = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    ranks[np.argsort(place[order], kind="stable")] = np.arange(len(order))
    found[order] = larger_before(ranks)
    return rows.append_column(name, pa.array(found))


def count_overtakers(df: DataFrame, order_col: str, time_col: str, by: Sequence[str] = (),
                     name: str = "overtaken_by", ranges: int | None = None) -> DataFrame:
    """Add how many rows of the same group come later by `order_col` but were earlier by timestamp `time_col`.

    A null time is later than all others. `order_col` has no nulls and is
    unique within a group. No pairs are formed: rows are cut into ranges by
    order and by time. A row's overtakers in its own order range are counted
    there, those in its own time range there, and all others from a table of
    row counts per pair of ranges.
    """
    by, timed = list(by), F.col(time_col).isNotNull()
    timed_rows = df.withColumn("_time", F.coalesce(F.unix_micros(time_col), F.lit((1 << 63) - 1)))
    rows = with_sorted_ranges(timed_rows, [*by, order_col], ranges).withColumnRenamed(BUCKET, "_place_range")
    bounds = range_bounds(rows.where(timed), "_time", range_count(df, ranges))
    # Rows without a time overtake nothing, so they get a time range of their own, after all others.
    time_range = F.when(timed, F.col(BUCKET)).otherwise(len(bounds) + 1).cast("int")
    rows = with_range_bucket(rows, "_time", bounds).withColumn("_time_range", time_range).drop(BUCKET)

    keys = [*by, "_place_range", "_time_range"]
    counts = rows.groupBy(*keys).agg(F.count_if(timed).alias("_rows"))
    every_time = F.explode(F.sequence(F.lit(0), F.lit(len(bounds) + 1))).alias("_time_range")
    full = counts.unionByName(counts.select(*by, "_place_range").distinct().select("*", every_time, F.lit(0).alias("_rows")))
    earlier = Window.partitionBy(*by, "_place_range").orderBy("_time_range").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*by, "_time_range").orderBy(F.desc("_place_range")).rowsBetween(Window.unboundedPreceding, -1)
    grid = full.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))
    grid = grid.withColumn("_before", F.sum("_rows").over(earlier)).withColumn("_far", F.sum("_before").over(later))

    near = rows.groupBy(*by, "_place_range").applyInArrow(
        lambda part: _count_within(part, order_col, "_near"), StructType([*rows.schema.fields]).add("_near", "long")
    )
    apart = F.when(timed, -1).otherwise(F.col("_place_range"))
    same_time = near.groupBy(*by, "_time_range", apart.alias("_apart")).applyInArrow(
        lambda part: _count_within(part, "_place_range", "_same_time"), StructType([*near.schema.fields]).add("_same_time", "long")
    )
    joined = same_time.join(grid, _null_safe_on(same_time, grid, keys))
    total = F.col("_near") + F.col("_same_time") + F.coalesce(F.col("_far"), F.lit(0))
    return joined.select(*[same_time[c] for c in df.columns], total.alias(name))
