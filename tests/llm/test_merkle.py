"""The hash tree against a plain one, on small made-up tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tally.llm.merkle import prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes, siblings):
    """The root of (hash, keys below) nodes; `siblings` collects (left, right) of every key on the way."""
    while len(nodes) > 1:
        runs, nodes = [nodes[i:i + 16] for i in range(0, len(nodes), 16)], []
        for run in runs:
            hashes = [h for h, _ in run]
            for i, (_, keys) in enumerate(run):
                for key in keys:
                    siblings[key].append(("".join(hashes[:i]), "".join(hashes[i + 1:])))
            nodes.append((digest(*hashes), [key for _, keys in run for key in keys]))
    return nodes[0]


def plain_proofs(rows, arrived):
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
    siblings, subroot, tops = {i: [] for i in order}, {}, []
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        top, keys = climb([(leaf(rows[i]), [i]) for i in order if rows[i][1] == source], siblings)
        subroot |= dict.fromkeys(keys, top)
        tops.append((top, keys))
    root, found = climb(tops, siblings)[0], []
    for i in order:
        folded = leaf(arrived(rows[i]))
        for left, right in siblings[i]:
            folded = digest(left, folded, right)
        found.append((rows[i][0], leaf(rows[i]), subroot[i], root, digest(*[a + b for a, b in siblings[i]]), folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {None: 1, "é": 300, "-": 2, "": 40}, {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    # Made-up rows; a few lack an id, a text or repeat another row.
    rows = [(None if i % 37 == 5 else i * 7, s, None, i, [None, "", "Été No. " * i][i % 3], "x", "y") for s, n in sizes.items() for i in range(n)]
    rows += [rows[0]] * 2 + [(3, *rows[0][1:4], "long " * 100_000, "x", "y")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = prove_rows(table, {"text": F.when(F.col("n_chars") % 4 != 1, F.col("text")).otherwise(F.lower("text"))}).collect()
    lowered = lambda r: (*r[:4], r[4].lower() if r[4] and r[3] % 4 == 1 else r[4])
    assert sorted((tuple(r) for r in got), key=str) == plain_proofs(rows, lowered)


def test_no_limit_on_how_many_rows_climb(spark):
    table = spark.createDataFrame([(i, "s", None, i, None, None, None) for i in range(900)], SCHEMA)
    spark.conf.set("spark.sql.cteRecursionRowLimit", "20")
    try:
        assert prove_rows(table).where("verified").count() == 900
    finally:
        spark.conf.unset("spark.sql.cteRecursionRowLimit")


def test_an_empty_table_has_no_proofs(spark):
    assert prove_rows(spark.createDataFrame([], SCHEMA)).collect() == []
