"""Grouped totals, one-pass category pivots and deterministic rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(name: str) -> Column:
    return F.asc_nulls_last(name)


def desc(name: str) -> Column:
    return F.desc_nulls_last(name)


def pivot_sum(df: DataFrame, keys: Sequence[str], category: str, measure: str,
              labels: dict[str, str]) -> DataFrame:
    """One row per key with a 64-bit sum of `measure` for each exact label.

    `labels` maps an output column to the category value it collects. Every
    key gets a row, even one whose rows carry only other labels (all zeros).
    Conditional sums keep this to a single aggregation with map-side
    combining, instead of the two passes `pivot` needs.
    """
    value = F.coalesce(F.col(measure).cast("bigint"), F.lit(0).cast("bigint"))
    sums = [
        F.coalesce(F.sum(F.when(F.col(category) == label, value)), F.lit(0).cast("bigint")).alias(name)
        for name, label in labels.items()
    ]
    return df.groupBy(*keys).agg(*sums)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                name: str = "pos") -> DataFrame:
    """Keep the first k rows of each group under a total order, numbered 1..k.

    Spark plans a partial per-group limit before the shuffle
    (WindowGroupLimit), so a hot group never ships more than k rows per task.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "pos") -> DataFrame:
    """The first k rows under a total order, numbered 1..k.

    The limit runs as TakeOrderedAndProject (a per-task top-k, then a merge of
    k rows per task); the numbering touches only those k rows.
    """
    head = df.orderBy(*order).limit(k)
    window = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(window).cast("int"))
