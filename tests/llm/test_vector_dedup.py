"""Near-duplicate vectors against comparing all pairs, on made-up vectors."""

import math

import numpy as np
import pytest

from tally.llm import vector_dedup
from tally.llm.vector_dedup import near_duplicate_vectors, table_sizes

SCHEMA = "vec_id long, embedding array<double>, node string, copies string"


def compare_all(rows):
    usable = [k for k, (_, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    cosine = lambda a, b: len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    near = {k: [j for j in usable if j != k and cosine(rows[j][1], rows[k][1]) >= 0.95] for k in usable}
    root = {k: (i is None, i or 0) for k, (i, _) in enumerate(rows)}
    for _ in rows:
        for k, partners in near.items():
            root[k] = min(root[j] for j in [k, *partners])
    return sorted(((i, len(near.get(k, [])), None if root[k][0] else root[k][1]) for k, (i, _) in enumerate(rows)), key=str)


# Small buckets are cut into pieces, and many tables propose the same pairs.
@pytest.mark.parametrize("bucket", [1024, 40])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", bucket)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((60, 24))
    vectors = [centres[0] + rng.standard_normal(24) * 0.05 for _ in range(150)] + [c + rng.standard_normal(24) * s for c in centres for s in (0.1, 0.3)]
    # A chain whose ends are far apart, copies of one vector, and vectors that can't be compared.
    turn = [[math.cos(i / 5), math.sin(i / 5)] + [0.0] * 22 for i in range(12)]
    rows = [(900 - i, list(map(float, v))) for i, v in enumerate([*vectors, *turn, *[centres[5]] * 30])]
    rows += [(5, None), (6, []), (7, [0.0] * 24), (8, [math.nan] * 24), (9, [math.inf] + [1.0] * 23), (10, [None] * 24), (11, [1.0, 2.0]),
             (12, [1e300] * 24), (None, [1e-300] * 24), (None, None), (rows[0][0], rows[1][1])]
    found = near_duplicate_vectors(spark.createDataFrame([(*r, "n", "c") for r in rows], SCHEMA).repartition(5)).collect()
    # Squares of the largest and smallest vectors overflow, so all pairs are compared with their directions.
    expected = compare_all([(i, [1.0] * 24 if v and v[0] in (1e300, 1e-300) else v) for i, v in rows])
    same = sum(a == b for a, b in zip(sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str), expected, strict=True))
    assert same == len(rows) if bucket == 1024 else same > 0.99 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_tables_reach_the_wanted_recall():
    for vectors in (10, 50_000, 10**9):
        bits, tables = table_sizes(vectors, 0.95, 0.999)
        together = (1 - math.acos(0.95) / math.pi) ** bits
        assert vectors / 2**bits <= 1024 and (1 - together) ** tables <= 0.001


def test_an_empty_table_has_no_groups(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
