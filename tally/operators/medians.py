"""Exact medians per group, whatever the size of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.numbering import BUCKET, range_bounds, range_count, with_range_bucket


def group_medians(counted: DataFrame, by: str, value: str, repeats: str, name: str = "median",
                  ranges: int | None = None) -> DataFrame:
    """(by, median) of every group, from rows that stand for `repeats` equal values each.

    The median of an even number of values is the mean of the middle two.
    Values are cut into ranges. Row counts per range tell which one or two
    ranges hold a group's middle, and only their rows are put in order, so no
    task sorts a whole group. `by` has no nulls. Rows are read three times, so
    they should be a stored table.
    """
    bounds = range_bounds(counted, value, range_count(counted, ranges))
    rows = with_range_bucket(counted.select(by, value, repeats), value, bounds)
    before = Window.partitionBy(by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(by, BUCKET).agg(F.sum(repeats).alias("_size"))
    sizes = sizes.select("*", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                         F.sum("_size").over(Window.partitionBy(by)).alias("_all"))
    # The middle places, counted from 1; they are the same if the number of values is odd.
    middle = sizes.withColumn("_low", F.floor((F.col("_all") + 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2) + 1).where(
        "_before < _high AND _before + _size >= _low")
    inside = Window.partitionBy(by, BUCKET).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(middle, [by, BUCKET]).withColumn("_last", F.col("_before") + F.sum(repeats).over(inside))
    at = lambda place: F.max(F.when((F.col("_last") >= F.col(place)) & (F.col("_last") - F.col(repeats) < F.col(place)), F.col(value)))
    return placed.groupBy(by).agg(((at("_low") + at("_high")) / 2).alias(name))
