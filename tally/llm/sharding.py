"""Stable assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import id_key, parts, unit_interval
from tally.sources.tables import read_table

SHARDS = 24


def claim(key: Column, shard: int, weight: float) -> Column:
    """How strongly `shard` claims a key; over many keys it wins in proportion to its weight."""
    return F.lit(float(weight)) / -F.log(unit_interval(key, F.lit(shard)))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the strongest claim on `key`.

    A claim depends only on the key, the shard and its weight, so adding a
    shard moves to it just the keys it wins, and no key moves between the
    others. A shard of weight 0 gets nothing.
    """
    claims = [F.struct(claim(key, s, w).alias("claim"), F.lit(-s).alias("shard"))
              for s, w in enumerate(weights) if w > 0]
    if not claims:
        raise ValueError("at least one shard needs a weight above 0")
    strongest = claims[0] if len(claims) == 1 else F.greatest(*claims)
    return -strongest["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  extra_weight: float | None = None) -> DataFrame:
    """Add shard, slot and grown_shard to every row.

    `shard` follows from the id and the weights alone; `slot` numbers the rows
    of a shard from 0 without gaps, and `grown_shard` is the shard after one
    more of `extra_weight` (the mean weight by default) is added. Existing
    columns of these names are replaced. Rows with a null id share one key;
    repeated rows get slots of their own; an empty table stays empty.

    A shard is numbered in many cells at once: rows are ordered within a cell,
    and a small table of cell counts gives each cell its first slot.
    """
    extra = sum(weights) / len(weights) if extra_weight is None else extra_weight
    key = id_key(id_col)
    cell = F.pmod(F.xxhash64(key, F.lit("cell")), F.lit(parts(docs.sparkSession))).cast("int")
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot", "grown_shard")]).alias("row"),
        key.alias("key"), cell.alias("cell"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, extra]).alias("grown_shard"))
    counts = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key")) - 1
    return placed.withColumn("within", within).join(first, ["shard", "cell"]).select(
        "row.*", "shard", (F.col("first") + F.col("within")).cast("long").alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write every row to the folder of its shard, `path`/shard=N, in slot order within each file."""
    placed = assign_shards(docs, weights, id_col).drop("grown_shard")
    cell = F.floor(F.col("slot") / F.lit(1_000_000))
    placed.repartition("shard", cell).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 24 equal ones, with its stored size and text checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(slim, [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
