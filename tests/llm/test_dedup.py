"""Exact, near and passage duplicates against plain Python, on small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from tally.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, split_buckets
from tally.llm.simhash import drop_near_duplicates, near_duplicates, ring_patterns
from tally.llm.substring_dedup import repeated_passages

SCHEMA = "doc_id long, text string, kept string, row string, hash string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, texts):
    """Documents with extra columns named like those the operators use themselves."""
    rows = [(i, t, "x", None, "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "Beta", "été", "delta,", "x\x00y", "ζ", "the", "of", "and"]
    long = [" ".join(rng.choices(words, k=n)) for n in (60, 130, 400, 5000)]
    passage = " ".join(f"w{i}" for i in range(70))
    found = [None, "", " \t\n", "a b", "ab", "a  b", "A b", *long, long[1] + " end", long[1].replace(" ", "\n"),
             "start " + passage + " tail", passage[:200], "other words " + passage, passage + " " + passage, "same " * 300, "same " * 300]
    return list(enumerate(found, start=10)) + [(50, long[2]), (51, long[2] + " x"), (52, None)]


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(spark, texts):
    normal = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts}
    original = dict(texts)
    got = exact_duplicates(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        group = [i for i in normal if normal[i] == normal[row.doc_id]]
        best = min(group, key=lambda i: (-len(original[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (best, len(group), best == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(normal[row.doc_id].encode()).hexdigest()
    kept = drop_exact_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "kept", "row", "hash"]
    assert {r.doc_id for r in kept.collect()} == {r.keep_id for r in got}


def test_small_buckets_give_the_same_groups(spark, texts):
    key = lambda df: sorted((r.doc_id, r.keep_id, r.group_size) for r in df.collect())
    docs = frame(spark, texts)
    assert key(exact_duplicates(docs, bucket_entries=1, max_depth=6)) == key(exact_duplicates(docs))


def test_the_directory_doubles_until_buckets_fit():
    assert split_buckets({}, 5, 2) == [0, 0, 0, 0]
    assert split_buckets({0: 4, 1: 3, 3: 2}, 5, 2) == [0, 1, 2, 2]
    assert split_buckets({2: 99}, 5, 2) == [0, 0, 1, 2]


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    docs = frame(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    assert sorted(((r.doc_id, r.text) for r in drop_exact_duplicates(docs).collect()), key=str) == [(1, "a"), (None, "b")]
    assert sum(r.kept for r in near_duplicates(docs).collect()) == 2


def test_the_longest_copy_stays_among_rows_that_share_an_id(spark):
    docs = frame(spark, [(i, "a" + " " * n + "b") for i in (None, 4) for n in (1, 5, 3)]).where("doc_id IS NULL")
    for parts in (1, 3):
        assert [r.text for r in drop_exact_duplicates(docs.repartition(parts)).collect()] == ["a     b"]


def test_near_duplicates_with_missing_or_shared_ids_keep_different_texts(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(None, one), (None, two), (None, two), (None, None), (7, three), (7, one + " end"), (7, "short")]
    got = drop_near_duplicates(frame(spark, rows), distance=7).collect()
    assert sorted((str(r.doc_id), r.text) for r in got if r.text) == sorted(
        [("None", two), ("7", three), ("7", "short"), *[(str(r.doc_id), r.text) for r in got if r.text and r.text.startswith(one)]])
    assert sum(r.text is None for r in got) == 1 and any((r.text or "").startswith(one) for r in got)


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark, texts):
    rng = random.Random(9)
    base = [f"t{i}" for i in range(300)]
    # Made-up near copies: each changes a few words of the last, so that links chain.
    for i in range(60, 120):
        base[rng.randrange(300)] = f"new{i}"
        texts = [*texts, (i, " ".join(base))]
    marks = {i: plain_fingerprint(t) for i, t in texts}
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            root[a] = min(root[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    got = near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{marks[i]:016x}", root[i]) for i in marks}
    assert len(set(root.values())) < len(marks) - 20
    assert {r.doc_id for r in drop_near_duplicates(frame(spark, texts)).collect()} == set(root.values())


def test_every_set_of_differing_segments_has_one_chain():
    masks = [mask for _, mask in ring_patterns(3)]
    assert len(set(masks)) == len(masks) == 56
    rng = np.random.default_rng(1)
    for _ in range(500):
        differ = sum(1 << int(b) for b in set(rng.integers(64, size=3)))
        assert any(differ & mask == 0 for mask in masks)


def test_repeated_passages_match_every_window(spark, texts):
    words = {i: WORD.findall(t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    got = {r.doc_id: r for r in repeated_passages(frame(spark, texts)).collect()}
    assert set(got) == set(words)
    for i, own in words.items():
        gone = [False] * len(own)
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        row = got[i]
        assert row.kept_text == " ".join(w for w, out in zip(own, gone) if not out)
        assert (row.n_words, row.n_removed) == (len(own), sum(gone))
        assert sum(size for _, size in row.repeats) == sum(gone)
    assert sum(r.n_removed for r in got.values()) > 500


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates, near_duplicates, drop_near_duplicates, repeated_passages])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
