"""Exact top-k search by inner product, pruned one block of dimensions at a time."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import parts
from tally.sources.tables import read_table

DIMS_PER_BLOCK = 16
QUERIES_PER_BLOCK = 4096


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v): every component as floor(scale * x); vectors with a missing or non-finite part are left out."""
    usable = F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("v"),
    )


def best_candidates(query: np.ndarray, columns: np.ndarray, rest: list[np.ndarray], alive: np.ndarray,
                    k: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that can still be among the k best after every block.

    `columns` holds one row per dimension. After each block of dimensions a
    candidate's final score lies within |rest of query| * |rest of candidate|
    of its partial score; those whose best case is below the k-th best worst
    case leave, and the next block reads only the ones that remain.
    """
    partial = np.zeros(alive.size, dtype=columns.dtype)
    for b, lo in enumerate(range(0, len(query), step)):
        block = columns[lo:lo + step]
        partial = partial + query[lo:lo + step] @ (block if alive.size == block.shape[1] else block[:, alive])
        if alive.size <= k:
            continue
        slack = np.linalg.norm(query[lo + step:].astype(np.float64)) * rest[b][alive] * (1 + 1e-9) + 1e-6
        worst = partial - slack
        stays = partial + slack >= np.partition(worst, worst.size - k)[worst.size - k]
        alive, partial = alive[stays], partial[stays]
    return alive, partial


def search_block(queries: pa.Table, candidates: pa.Table, k: int, step: int) -> pa.Table:
    """The k best candidates of this block for every query of this block, same vector length only."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    sides = []
    for side in (queries, candidates):
        values = side.column("v").combine_chunks()
        lengths = np.diff(values.offsets.to_numpy())
        sides.append((side.column("id").to_numpy(), values.flatten().to_numpy(zero_copy_only=False), lengths))
    (q_ids, q_flat, q_len), (c_ids, c_flat, c_len) = sides
    for dims in np.unique(q_len):
        pick = c_len == dims
        if not pick.any():
            continue
        ids = c_ids[pick]
        rows = c_flat[np.repeat(pick, c_len)].reshape(ids.size, dims)
        asked = q_flat[np.repeat(q_len == dims, q_len)].reshape(-1, dims)
        # Doubles hold these whole numbers exactly up to 2**53; larger sums are taken in 64-bit integers.
        peak = float(np.abs(rows).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, int(dims))
        kind = np.float64 if peak < 2.0**53 else np.int64
        columns = np.ascontiguousarray(rows.T.astype(kind))
        squares = np.cumsum((rows.astype(np.float64) ** 2)[:, ::-1], axis=1)[:, ::-1]
        rest = [np.sqrt(squares[:, lo + step]) if lo + step < dims else np.zeros(ids.size)
                for lo in range(0, int(dims), step)]
        for own, query in zip(q_ids[q_len == dims], asked.astype(kind)):
            alive, scores = best_candidates(query, columns, rest, np.flatnonzero(ids != own), k, step)
            first = np.lexsort((ids[alive], -scores))[:k]
            found.append((np.full(first.size, own), ids[alive][first], scores[first].astype(np.int64)))
    joined = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(x, pa.int64()) for x in joined))))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 1024,
                       dims_per_block: int = DIMS_PER_BLOCK) -> DataFrame:
    """For each query vector, the k other vectors with the largest inner product.

    Components are turned into whole numbers, floor(scale * x), so scores are
    exact. Returns query_id, rank (from 1), vec_id, score; equal scores go by
    smaller id. Rows with a null id, a null vector or a null or non-finite
    component take no part; only vectors of the query's length are compared.
    An id listed twice is asked once, and each of its rows is a candidate for
    others. An empty table gives no rows. Scores must fit a 64-bit integer.

    Queries are cut into blocks of bounded size and candidates into cells;
    every (block, cell) pair is searched in its own task and returns k rows
    per query.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_col, vector_col, scale)
    asked = whole_vectors(vectors.where(is_query), id_col, vector_col, scale).dropDuplicates(["id"])
    blocks, cells = max(1, math.ceil(asked.count() / QUERIES_PER_BLOCK)), parts(spark)
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("block", spread(blocks)).withColumn("cell", every(cells))
    rows = rows.withColumn("cell", spread(cells)).withColumn("block", every(blocks))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search_block(queries, candidates, k, dims_per_block)

    found = asked.groupBy("block", "cell").cogroup(rows.groupBy("block", "cell")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every embedding whose id is divisible by 100."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
