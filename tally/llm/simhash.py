"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tally.llm.common import id_key, stored, whole_rows
from tally.llm.components import connected_components
from tally.sources.tables import read_table

HASH_SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
#: Row b: the eight bits of byte b, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: bytes | None, width: int) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half the shingle hashes set it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - width + 1)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    votes = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(votes.ravel() * 2 > hashes.size, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """(id, row, fp) for every row of `docs`."""
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).cast("binary").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(found.view(np.int64))], ["id", "row", "fp"])

    return rows.mapInArrow(mark, f"id {rows.schema['id'].dataType.simpleString()}, row long, fp long")


def chain_budgets(distance: int) -> list[int]:
    """How many bits may differ within the first 1, 2, ... segments of a chain around the ring."""
    return [distance * length // SEGMENTS for length in range(1, SEGMENTS + 1)]


def ring_patterns(distance: int) -> list[tuple[int, int]]:
    """(start, mask): where a chain starts, and the segments that are equal along it.

    Two fingerprints at most `distance` bits apart differ in at most
    `distance` segments. Going round the ring of segments, some start keeps
    the differences seen so far within the proportional budget at every
    length. So it is enough to look for partners that agree on all segments
    but a set that keeps to the budgets from its start.
    """
    budgets, found = chain_budgets(distance), []
    for start in range(SEGMENTS):
        for differing in combinations(range(SEGMENTS), distance):
            if all(sum(d < length for d in differing) <= budgets[length - 1] for length in range(1, SEGMENTS + 1)):
                free = sum(((1 << SEGMENT_BITS) - 1) << SEGMENT_BITS * ((start + d) % SEGMENTS) for d in differing)
                found.append((start, free ^ ((1 << 64) - 1)))
    return found


def within_budgets(one: np.ndarray, other: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Which pairs keep to the chain's budgets and, of those, to the distance; sides broadcast."""
    differ = one ^ other
    near, chain = np.ones(differ.shape, dtype=bool), 0
    for length, budget in enumerate(chain_budgets(distance)[:-1]):
        chain |= ((1 << SEGMENT_BITS) - 1) << SEGMENT_BITS * ((start + length) % SEGMENTS)
        near &= np.bitwise_count(differ & np.uint64(chain)) <= budget
    near[near] = np.bitwise_count(differ[near]) <= distance
    return near


def links_in_run(run: np.ndarray, start: int, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among the fingerprints of one key, one per fingerprint at most.

    Fingerprints are reached from the first one step by step, and each is
    linked to the one that the search began with, so no group is written out
    as all its pairs.
    """
    links, left = [], run
    while left.size > 1:
        root, left = left[0], left[1:]
        frontier = np.array([root])
        while frontier.size and left.size:
            near = np.zeros(left.size, dtype=bool)
            for i in range(0, frontier.size, 64):
                near |= within_budgets(frontier[i:i + 64, None], left[None, :], start, distance).any(axis=0)
            frontier, left = left[near], left[~near]
            links.append((np.full(frontier.size, root), frontier))
    return links


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of fingerprints within `distance` bits."""
    patterns = ring_patterns(distance)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keyed = distinct.select("fp", F.posexplode(F.array(*[F.lit(signed(m)) for _, m in patterns])).alias("pattern", "mask"))
    keyed = keyed.select("pattern", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")
    starts = [start for start, _ in patterns]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(pattern: np.ndarray, key: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            edge = np.flatnonzero((pattern[1:] != pattern[:-1]) | (key[1:] != key[:-1])) + 1
            first, last = np.concatenate([[0], edge]), np.concatenate([edge, [fp.size]])
            found = [pair for i in np.flatnonzero(last - first > 1)
                     for pair in links_in_run(fp[first[i]:last[i]], starts[pattern[first[i]]], distance)]
            a, b = (np.concatenate(x) for x in zip(*found)) if found else [np.empty(0, np.uint64)] * 2
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(batch.column(c).to_numpy() for c in ("pattern", "key", "fp"))
            rows = (*rows[:2], rows[2].view(np.uint64))
            # The last key of a batch may go on in the next one, so its rows wait.
            ongoing = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            if held and ongoing.all() and held[-1][0][-1] == rows[0][0] and held[-1][1][-1] == rows[1][0]:
                held.append(rows)
                continue
            done = [*held, tuple(x[~ongoing] for x in rows)]
            held = [tuple(x[ongoing] for x in rows)]
            if held[0][0].size < rows[0].size or len(done) > 1:
                yield linked(*(np.concatenate(x) for x in zip(*done)))
        if held:
            yield linked(*(np.concatenate(x) for x in zip(*held)))

    return keyed.repartition("pattern", "key").sortWithinPartitions("pattern", "key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the smallest id it is linked to.

    Texts are lower-cased (A-Z), cut into words at blanks and into shingles of
    `width` words, repeats included; a shorter text is one shingle, and null
    or blank ones have fingerprint 0. Documents whose fingerprints differ in
    at most `distance` bits (up to 7) are linked, and links chain. Returns the
    id column, fingerprint (16 hex digits), component_id and kept, which is
    true for one row of each component: the smallest id, first of its repeats.
    Null ids count as the largest. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, width, id_col, text_col), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    distinct = marked.groupBy("fp").agg(first.alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), distance))
    member = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("smallest"))
    member = member.join(smallest, "root").select("fp", "smallest")
    return marked.join(member, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("smallest.id").alias("component_id"), (F.col("row") == F.col("smallest.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """`docs` with one document of every near-duplicate component, the one with the smallest id.

    Columns stay as they are. Rows are told apart by id and text, so different
    texts that share an id, or have none, stay unless they are near-duplicates.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(whole_rows(docs), id_key(id_col).alias("_key"), F.sha2(text, 256).alias("_digest"))
    marked = docs.select(F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest")).alias("id"),
                         F.col(text_col).alias("text"))
    kept = near_duplicates(marked, width, distance, "id", "text").where("kept").select(
        id_key("id.id").alias("_key"), F.col("id.digest").alias("_digest"))
    return rows.join(kept, ["_key", "_digest"], "left_semi").dropDuplicates(["_key", "_digest"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, distance=3)
