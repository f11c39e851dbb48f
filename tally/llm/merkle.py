"""A hash tree over a table: one digest for the whole, and a proof for every row that it belongs to it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.common import parts, stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: How many consecutive nodes share a parent.
FAN_OUT = 16
#: The tree over all groups. Groups have trees of their own, named "-" for null and "=name" for others.
ALL = ""

#: Climbs from the lowest runs to the root. A row stands for the leaves of one run, which share every
#: node above it: `folded` has what each leaf's own hash has become, `above` the siblings met so far.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT *, '' AS above, CAST(NULL AS STRING) AS subroot FROM {lowest}
  UNION ALL
  SELECT leaves,
         IF(n.lone, c.folded, transform(c.folded, f -> sha2(concat(
           array_join(slice(n.members, 1, c.place), ''), f, array_join(slice(n.members, c.place + 2, {fan_out}), '')), 256))),
         n.hash, n.up_tree, n.up_level, n.up_run, n.place,
         concat(c.above, array_join(slice(n.members, 1, c.place), ''), array_join(slice(n.members, c.place + 2, {fan_out}), '')),
         IF(n.tree = '' AND c.subroot IS NULL, c.hash, c.subroot)
  FROM climb c JOIN {nodes} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_run = n.run
)
SELECT leaves, folded, above, subroot, hash AS root FROM climb WHERE up_run IS NULL LIMIT ALL
"""


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash of one row: each value as its length in bytes, a colon and its text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's place in its tree, from 0, and the tree's size.

    Rows are dealt out in ranges of (tree, `order`), so a tree that holds most
    rows is numbered by many tasks.
    """
    cut = rows.repartitionByRange(parts(rows.sparkSession), "tree", *order).withColumn("range", F.spark_partition_id())
    cut = stored(cut, "tree-ranges")
    counts, tree = cut.groupBy("tree", "range").count(), Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                           F.sum("count").over(tree).alias("size"))
    inside = Window.partitionBy("tree", "range").orderBy(*order)
    return cut.join(starts, ["tree", "range"]).withColumn("pos", F.row_number().over(inside) - 1 + F.col("start")).drop("range", "start")


def build_tree(nodes: DataFrame) -> DataFrame:
    """All runs above `nodes` (tree, size, pos, hash), level by level until each tree has one node.

    Returns tree, level, run, members (the hashes under it), lone (whether the
    tree has a single node, which then stands for itself), hash and top
    (whether it is the tree's root).
    """
    levels, size = [], nodes.agg(F.max("size")).first()[0] or 0
    while size:
        runs = nodes.groupBy("tree", F.expr(f"pos div {FAN_OUT}").alias("run"), "size").agg(
            F.sort_array(F.collect_list(F.struct("pos", "hash")))["hash"].alias("members"))
        lone = F.col("size") == 1
        levels.append(stored(runs.select(
            "tree", F.lit(len(levels) + 1).alias("level"), "run", "members", lone.alias("lone"),
            F.when(lone, F.col("members")[0]).otherwise(F.sha2(F.array_join("members", ""), 256)).alias("hash"),
            (F.col("size") <= FAN_OUT).alias("top"), F.ceil(F.col("size") / FAN_OUT).alias("size")), "tree-level"))
        nodes = levels[-1].where("NOT top").select("tree", "size", F.col("run").alias("pos"), "hash")
        size = 0 if size <= FAN_OUT else -(-size // FAN_OUT)
    if not levels:
        return nodes.sparkSession.createDataFrame([], "tree string, level int, run long, members array<string>, lone boolean, hash string, top boolean")
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found.drop("size")


def linked_nodes(leaves: DataFrame) -> DataFrame:
    """Every node above `leaves` with its parent's key and its place among the parent's members; the root has neither."""
    own = build_tree(leaves)
    tops = placed(own.where("top").select(F.lit(ALL).alias("tree"), F.col("tree").alias("name"), "hash"), ["name"])
    link = lambda tree, level, pos: [tree.alias("up_tree"), level.cast("int").alias("up_level"),
                                     F.floor(pos / FAN_OUT).alias("up_run"), (pos % FAN_OUT).cast("int").alias("place")]
    inner = link(F.col("tree"), F.col("level") + 1, F.col("run"))
    outer = own.where("top").join(tops.select(F.col("name").alias("tree"), "pos"), "tree")
    root = build_tree(tops)
    found = own.where("NOT top").select("*", *inner).union(
        outer.select(*own.columns, *link(F.lit(ALL), F.lit(1), F.col("pos")))).union(
        root.where("NOT top").select("*", *inner)).union(
        root.where("top").select("*", *[F.lit(None).cast(t) for t in ("string", "int", "long", "int")]))
    return stored(found.drop("top"), "tree-nodes")


def prove_rows(docs: DataFrame, arrived: Mapping[str, Column] | None = None, fields: Sequence[str] = tuple(FIELDS),
               id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Hash every row into a tree, and check each row as it arrived against the tree's root.

    `arrived` gives the fields that may differ in the copy to be checked, as
    columns of `docs`. Within a group (null is one) rows go by id, then by
    hash; every 16 consecutive nodes share a parent, and the groups' roots are
    leaves of one more tree, in order of their names' bytes. Returns the id
    column, leaf, subroot, root, proof_sha256 (of all siblings on the way up),
    folded_root (what the arrived row and these siblings hash to) and verified.

    Nulls, empty texts and texts of any length are hashed as they are. Equal
    rows have leaves of their own. An empty table gives no rows.
    """
    arrived = arrived or {}
    group = F.col(group_col).cast("string")
    leaves = placed(stored(docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), F.col(id_col).alias("id"),
        leaf_hash([F.col(f) for f in fields]).alias("hash"),
        leaf_hash([arrived.get(f, F.col(f)) for f in fields]).alias("arrived")), "tree-leaves"), ["id", "hash"])
    nodes = linked_nodes(leaves)
    rows = F.sort_array(F.collect_list(F.struct((F.col("pos") % FAN_OUT).cast("int").alias("place"), "id", "hash", "arrived")))
    runs = leaves.groupBy("tree", F.expr(f"pos div {FAN_OUT}").alias("run")).agg(rows.alias("leaves"))
    before = lambda place: F.array_join(F.slice("members", 1, place), "")
    after = lambda place: F.array_join(F.slice("members", place + 2, FAN_OUT), "")
    lowest = runs.join(nodes.where("level = 1").withColumnRenamed("hash", "node"), ["tree", "run"]).select(
        F.transform("leaves", lambda r: F.struct(
            r["id"].alias("id"), r["hash"].alias("leaf"), F.concat(before(r["place"]), after(r["place"])).alias("near"))).alias("leaves"),
        F.transform("leaves", lambda r: F.when(F.col("lone"), r["arrived"]).otherwise(
            F.sha2(F.concat(before(r["place"]), r["arrived"], after(r["place"])), 256))).alias("folded"),
        F.col("node").alias("hash"), "up_tree", "up_level", "up_run", "place")
    climbed = docs.sparkSession.sql(CLIMB_SQL.format(lowest="{lowest}", nodes="{nodes}", fan_out=FAN_OUT), lowest=lowest, nodes=nodes)
    each = climbed.select("above", "subroot", "root", F.explode(F.arrays_zip("leaves", "folded")).alias("row"))
    return each.select(
        F.col("row.leaves.id").alias(id_col), F.col("row.leaves.leaf").alias("leaf"), "subroot", "root",
        F.sha2(F.concat("row.leaves.near", "above"), 256).alias("proof_sha256"), F.col("row.folded").alias("folded_root"),
        (F.col("row.folded") == F.col("root")).alias("verified"))
