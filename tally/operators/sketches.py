"""Frequent items in one pass, from summaries of bounded size that Spark merges between tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A summary that tracks n items is off by at most this share of all rows, divided by n.
ERROR_OF_SUMMARY = 3.5
LEAST_TRACKED, MOST_TRACKED = 10_000, 1_000_000


def frequent_items(df: DataFrame, keys: Sequence[str], error: float, name: str = "count_est") -> DataFrame:
    """Estimated counts of the most frequent key tuples of `df`, nulls included.

    Estimates are within error * N of the true counts over N rows, and every
    key with more than error * N rows is returned. With fewer than
    `LEAST_TRACKED` different keys the counts are exact.
    """
    tracked = max(LEAST_TRACKED, math.ceil(2 * ERROR_OF_SUMMARY / error))
    if tracked > MOST_TRACKED:
        raise ValueError(f"an error below {2 * ERROR_OF_SUMMARY / MOST_TRACKED} needs exact counts")
    # Summaries take single values, so a key tuple goes in as JSON, which leaves out nulls.
    key = F.to_json(F.struct(*keys)).alias("_key")
    top = df.select(key).agg(F.expr(f"approx_top_k(_key, {math.ceil(1 / error)}, {tracked})").alias("_top"))
    found = top.select(F.inline("_top")).select(F.from_json("item", StructType([df.schema[k] for k in keys])).alias("_key"), "count")
    return found.select("_key.*", F.col("count").alias(name))
