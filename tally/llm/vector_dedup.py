"""Near-duplicate vectors: random hyperplanes propose them, their exact cosine decides."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tally.llm.common import join_groups, stored
from tally.llm.components import connected_components
from tally.sources.tables import read_table

#: Vectors compared with each other in one task at a time; larger buckets are cut into pieces of this size.
BUCKET_ROWS = 1024
COMPARED_AT_ONCE = 256


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """How many hyperplanes a table has and how many tables there are.

    Buckets keep about the same size however many vectors there are. Two
    vectors with this cosine fall on the same side of a plane with chance
    1 - angle / pi, and share a bucket of some table with chance `recall`.
    """
    bits = max(0, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as rows of length 1, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def with_codes(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """Add `codes`: for each table, on which side of its hyperplanes the vector `v` lies."""
    weights = 1 << np.arange(bits, dtype=np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            found, lengths = np.zeros((batch.num_rows, tables), np.int64), batch.column("dims").to_numpy()
            for dims in np.unique(lengths):
                if dims not in planes:
                    planes = {dims: np.random.default_rng([seed, dims]).standard_normal((dims, tables * bits))}
                picked = np.flatnonzero(lengths == dims)
                sides = unit_rows(batch.column("v").take(pa.array(picked))) @ planes[dims] > 0
                found[picked] = sides.reshape(picked.size, tables, bits) @ weights
            codes = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * tables, found.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns, codes], [*batch.schema.names, "codes"])

    return vectors.mapInArrow(add, StructType([*vectors.schema.fields]).add("codes", ArrayType(LongType())))


def links_within(rows: pa.Table, cosine: float) -> pa.Table:
    """(node, links, root) for the vectors of one bucket, or of two pieces of it, that have links here.

    A pair counts in the first table that puts it into one bucket, so that no
    pair counts twice. `links` adds up the copies of a vector's partners, and
    `root` is the smallest node that links lead to within these rows.
    """
    order = np.argsort(rows["node"].to_numpy())
    rows = rows.take(pa.array(order))
    node, copies, piece = (rows[c].to_numpy() for c in ("node", "copies", "piece"))
    unit, table = unit_rows(rows["v"].combine_chunks()), rows["table"][0].as_py()
    earlier = rows["codes"].combine_chunks().flatten().to_numpy().reshape(node.size, -1)[:, :table]
    across = rows["one"][0].as_py() != rows["other"][0].as_py()
    near = np.zeros((node.size, node.size), dtype=bool)
    for lo in range(0, node.size, COMPARED_AT_ONCE):
        part = slice(lo, lo + COMPARED_AT_ONCE)
        block = unit[part] @ unit.T >= cosine
        if across:
            block &= piece[part, None] != piece[None, :]
        hit, partner = np.flatnonzero(block.any(axis=1)), np.flatnonzero(block.any(axis=0))
        for codes in earlier.T:
            block[np.ix_(hit, partner)] &= codes[part][hit, None] != codes[None, partner]
        near[part] = block
    near |= near.T
    np.fill_diagonal(near, False)
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    root, before = np.arange(linked.size), None
    # Every vector takes the smallest root among its partners, then that one's root, until none changes.
    while before is None or (root != before).any():
        before = root
        for lo in range(0, linked.size, COMPARED_AT_ONCE):
            seen = np.where(near[lo:lo + COMPARED_AT_ONCE], root, linked.size).min(axis=1)
            root = np.concatenate([root[:lo], np.minimum(root[lo:lo + COMPARED_AT_ONCE], seen), root[lo + COMPARED_AT_ONCE:]])
        root = root[root]
    return pa.table({"node": node[linked], "links": near @ copies[linked], "root": node[linked][root]})


def vector_links(vectors: DataFrame, cosine: float, recall: float, seed: int) -> DataFrame:
    """(node, links, root) rows for `vectors` (node, v, dims, copies); see links_within."""
    bits, tables = table_sizes(vectors.count(), cosine, recall)
    coded = stored(with_codes(vectors, bits, tables, seed), "vector-codes")
    keys = ["dims", "table", "code"]
    keyed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    large = stored(keyed.groupBy(*keys).count().where(F.col("count") > BUCKET_ROWS).select(
        *keys, F.ceil(F.col("count") / BUCKET_ROWS).alias("pieces")), "large-buckets")
    cut = keyed.join(large, keys, "left").fillna(1, ["pieces"]).withColumn("piece", F.pmod(F.xxhash64("node"), "pieces"))
    paired = cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        *keys, F.least("piece", "with").alias("one"), F.greatest("piece", "with").alias("other"), "piece", "node", "copies", "v", "codes")
    return paired.groupBy(*keys, "one", "other").applyInArrow(
        lambda rows: links_within(rows, cosine), "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.9999, seed: int = 29,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: how many others it is linked to, and the smallest id that links lead to.

    Vectors are linked when they share a bucket of some table and their cosine
    is at least `cosine`; a pair right at that cosine is missed with chance
    1 - `recall`, closer pairs less often. Returns the id column, n_links,
    component_id and kept (the id is its component's smallest).

    Vectors that are null, empty, all zero or hold a null or non-finite number
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once and all count. Rows that repeat an id count as vectors of
    their own; null ids come last. An empty table gives no rows.
    """
    usable = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
                        & F.exists(vector_col, lambda x: x != 0), F.lit(False))
    hashes = [F.xxhash64(F.lit(i), vector_col).alias(f"h{i}") for i in range(2)]
    rows = vectors.select(F.col(id_col).alias("id"), usable.alias("usable"), F.col(vector_col).alias("v"), *hashes)
    first = F.min(F.struct(F.col("id").isNull(), "id"))
    distinct = rows.where("usable").groupBy("h0", "h1").agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("v").alias("v"))
    # Ranges of rows are numbered in order, so that a smaller node never has a larger id.
    nodes = stored(distinct.repartitionByRange("first", "h0", "h1").sortWithinPartitions("first", "h0", "h1").select(
        F.monotonically_increasing_id().alias("node"), "*", F.size("v").alias("dims")), "vectors")
    found = stored(vector_links(nodes.select("node", "v", "dims", "copies"), cosine, recall, seed), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    member = stored(nodes.drop("v", "dims").join(roots.withColumnRenamed("root", "low"), "node", "left").join(links, "node", "left").select(
        "h0", "h1", "copies", "first", F.coalesce("low", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    smallest = stored(member.groupBy("root").agg(F.min("first.id").alias("component_id"), F.count(F.lit(1)).alias("members")), "vector-roots")
    member = stored(join_groups(member, smallest, ["root"], "members").select("h0", "h1", "copies", "n_links", "component_id"), "vector-members")
    linked = join_groups(rows.where("usable").select("id", "h0", "h1"), member, ["h0", "h1"], "copies")
    alone = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.select("id", "n_links", "component_id").union(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
