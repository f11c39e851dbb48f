"""Mixing, sharding and vector search on small made-up tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tally.llm.mixing import mix_sources, poisson_steps
from tally.llm.sharding import assign_shards, write_shards
from tally.llm.vector_search import top_inner_products

DOCS = "doc_id long, text string, source string, steps string, copy string, shard string"


def docs(spark, sizes):
    rows = [(i * 10_000 + k, "x" * 99, s, "s", "c", "h") for i, (s, n) in enumerate(sizes.items()) for k in range(n)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("mean", [0.3, 4.0, 900.0])
def test_poisson_steps_are_the_cumulative_distribution(spark, mean):
    steps = spark.range(1).select(poisson_steps(F.lit(mean)).alias("s")).first()["s"]
    for k in (0, int(mean), int(mean + 2 * math.sqrt(mean))):
        exact = math.fsum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(k + 1))
        assert steps[k] == pytest.approx(exact, abs=1e-9)
    assert steps[-1] == pytest.approx(1)


def test_sources_reach_their_weights(spark):
    table = docs(spark, {"big": 6000, "small": 600, None: 600, "unwanted": 50})
    mixed = mix_sources(table, {"big": 2, "small": 1, None: 1})
    rows = mixed.collect()
    share = Counter(r.source for r in rows)
    assert mixed.columns == ["doc_id", "text", "source", "steps", "shard", "copy"]
    assert set(share) == {"big", "small", None} and len(rows) == pytest.approx(7250, rel=0.06)
    assert share["big"] / len(rows) == pytest.approx(0.5, abs=0.03) and share["small"] / len(rows) == pytest.approx(0.25, abs=0.03)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(table, {"big": 2, "small": 1, None: 1}).collect()))


def test_mixing_odd_tables(spark):
    assert mix_sources(docs(spark, {})).collect() == []
    assert mix_sources(docs(spark, {"a": 5}), {"b": 1}).collect() == []
    odd = spark.createDataFrame([(None, None, None, None, None, None), (1, "", "a", None, None, None)] * 40, DOCS)
    assert all(r.copy >= 1 for r in mix_sources(odd).collect())


def test_shards_are_gapless_weighted_and_stable(spark):
    table = docs(spark, {"a": 6000}).union(spark.createDataFrame([(None, None, None, None, None, None)] * 2, DOCS))
    rows = assign_shards(table, [1.0, 1.0, 2.0, 0.0], extra_weight=1.0).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in {r.shard for r in rows}}
    assert set(slots) == {0, 1, 2} and all(v == list(range(len(v))) for v in slots.values())
    assert len(slots[2]) / len(rows) == pytest.approx(0.5, abs=0.03)
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {4}
    again = {r.doc_id: r.shard for r in assign_shards(table.repartition(5), [1.0, 1.0, 2.0, 0.0, 1.0]).collect()}
    assert all(again[r.doc_id] == r.grown_shard for r in rows)
    assert assign_shards(docs(spark, {}), [1.0]).collect() == []


def test_shard_files_hold_every_row(spark, scratch):
    write_shards(docs(spark, {"a": 300}), f"{scratch}/shards", [1.0] * 4)
    assert spark.read.parquet(f"{scratch}/shards").select("doc_id").distinct().count() == 300


def test_search_finds_what_comparing_everything_finds(spark):
    value = lambda i, d: math.sin(i * 7 + d * d) * (3 if i % 5 else 0.1)
    vectors = [(i, [value(i % 180, d) for d in range(40)], "x") for i in range(200)]
    odd = [(900, None, "x"), (901, [1.0, None] * 20, "x"), (902, [math.nan] * 40, "x"), (903, [math.inf] * 40, "x"), (904, [2.0] * 3, "x"),
           (None, [1.0] * 40, "x"), (0, vectors[0][1], "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, score string")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in vectors}
    got = top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, dims_per_block=16).collect()
    for query in range(0, 200, 20):
        scores = [(-sum(a * b for a, b in zip(whole[query], whole[i])), i) for i in whole if i != query]
        scores += [s for s in scores if s[1] == 0]
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert found == [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:7], start=1)]
    assert len(got) == 70
    assert top_inner_products(table.limit(0), F.lit(True)).collect() == []


def test_rows_without_ids_are_drawn_one_by_one(spark):
    rows = spark.createDataFrame([(None, "s", f"text {i}") for i in range(3000)], "doc_id long, source string, text string")
    for seed in range(4):
        mixed = mix_sources(rows, seed=seed)
        assert 1700 < mixed.select("text").distinct().count() < 2100
