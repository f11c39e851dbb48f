"""Connected components of a graph of links, without gathering links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import run_dir
from tally.sinks.tables import saved


def hang_under_smallest(links: DataFrame, up: bool) -> DataFrame:
    """One star step over links (a, b).

    Every node a joins the smallest node it can see: with `up`, its larger
    neighbours are hung under that node; without, its smaller ones and itself.
    Both steps keep components as they are.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    seen = links.select(high, low)
    if up:
        seen = seen.union(seen.select(F.col("b").alias("a"), F.col("a").alias("b")))
    root = seen.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    hung = seen.join(root, "a")
    if up:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).union(root.select("a", F.col("root").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links between nodes of any type that sorts to (node, root): the smallest node each can reach.

    Nodes that are their own root are left out, and so are nodes without
    links. Steps repeat until nothing moves, which takes about as many rounds
    as the logarithm of the longest path. Every round is written to the shared
    folder.
    """
    before, links = None, links.where("a <> b").distinct()
    while True:
        step = hang_under_smallest(hang_under_smallest(links, up=True), up=False)
        links = saved(step, run_dir(links.sparkSession, "components"))
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
