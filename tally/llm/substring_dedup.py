"""Find and remove long word sequences that repeat earlier documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import parts
from tally.llm.word_hashes import window_hashes, word_hashes
from tally.sources.tables import read_table

WINDOW = 50
#: Hashes sent in one go by a task.
HASHES_PER_BATCH = 400_000
LAST = np.iinfo(np.int64).max
#: A parcel holds hashes of many documents that go to one place: `owner` points into `ids` and `cells`.
PARCEL = ["to", "ids", "cells", "owner", "hashes", "blocks"]
PARCEL_SCHEMA = "to int, ids binary, cells binary, owner binary, hashes binary, blocks binary"

Entry = tuple[int, int, np.ndarray, np.ndarray]


def parcels(to: np.ndarray, ids: np.ndarray, cells: np.ndarray, owner: np.ndarray, hashes: np.ndarray,
            blocks: np.ndarray) -> pa.RecordBatch:
    """One row for each value of `to`, with the hashes that go there and whose they are."""
    order = np.argsort(to, kind="stable")
    edges = np.flatnonzero(np.diff(to[order], prepend=-1))
    rows = []
    for pick in np.split(order, edges[1:]) if order.size else []:
        own, index = np.unique(owner[pick], return_inverse=True)
        columns = (ids[own], cells[own], index.astype(np.uint32), hashes[pick], np.packbits(blocks[pick]))
        rows.append([int(to[pick[0]]), *(c.tobytes() for c in columns)])
    columns = list(zip(*rows)) or [[]] * len(PARCEL)
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PARCEL)


def unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """(ids, cells, hashes, blocks) with one entry per hash."""
    found = [[np.empty(0, np.int64)], [np.empty(0, np.int32)], [np.empty(0, np.uint64)], [np.empty(0, bool)]]
    for row in table.to_batches():
        for ids, cells, owner, hashes, blocks in zip(*(row.column(c) for c in PARCEL[1:])):
            own = np.frombuffer(owner.as_py(), np.uint32)
            found[0].append(np.frombuffer(ids.as_py(), np.int64)[own])
            found[1].append(np.frombuffer(cells.as_py(), np.int32)[own])
            size = len(hashes.as_py()) // max(own.size, 1)
            found[2].append(np.frombuffer(hashes.as_py(), f"<u{size or 8}").astype(np.uint64))
            found[3].append(np.unpackbits(np.frombuffer(blocks.as_py(), np.uint8), count=own.size).astype(bool))
    return tuple(map(np.concatenate, found))


def sent(entries: Iterable[Entry], places: int, short: bool) -> Iterator[pa.RecordBatch]:
    """Parcels of the (id, cell, hashes, blocks) of documents, dealt to `places` by hash.

    The place already says part of a hash, so `short` sends only half of its bits.
    """
    def packed(held: list[Entry]) -> pa.RecordBatch:
        hashes = np.concatenate([np.empty(0, np.uint64), *[e[2] for e in held]])
        return parcels(
            (hashes % np.uint64(places)).astype(np.int32), np.array([e[0] for e in held], np.int64),
            np.array([e[1] for e in held], np.int32), np.repeat(np.arange(len(held)), [e[2].size for e in held]),
            (hashes >> np.uint64(32)).astype(np.uint32) if short else hashes,
            np.concatenate([np.empty(0, bool), *[e[3] for e in held]]))

    held, size = [], 0
    for entry in entries:
        held.append(entry)
        size += entry[2].size
        if size >= HASHES_PER_BATCH:
            yield packed(held)
            held, size = [], 0
    yield packed(held)


def answered(ids: np.ndarray, cells: np.ndarray, hashes: np.ndarray, hit: np.ndarray) -> pa.Table:
    """Parcels that take the hashes marked in `hit` back to the cells of their documents."""
    ids, cells, hashes = ids[hit], cells[hit], hashes[hit]
    own, first, owner = np.unique(ids, return_index=True, return_inverse=True)
    return pa.Table.from_batches([parcels(cells, own, cells[first], owner, hashes, np.zeros(ids.size, bool))])


def probe_blocks(table: pa.Table) -> pa.Table:
    """Probe the index of reference blocks with every rolling window of the same hash range.

    A window is hit if it equals a block of an earlier document; a block is hit
    if it equals a window of a later one.
    """
    ids, cells, hashes, blocks = unpacked(table)
    index = np.unique(hashes[blocks])
    if index.size:
        slot = np.minimum(np.searchsorted(index, hashes), index.size - 1)
        found = index[slot] == hashes
        ids, cells, hashes, blocks, slot = (x[found] for x in (ids, cells, hashes, blocks, slot))
        first, last = np.full(index.size, LAST), np.full(index.size, -LAST)
        np.minimum.at(first, slot[blocks], ids[blocks])
        np.maximum.at(last, slot, ids)
        hit = (first[slot] < ids) | blocks & (last[slot] > ids)
    else:
        hit = np.zeros(ids.size, bool)
    return answered(ids, cells, hashes, hit)


def match_windows(table: pa.Table) -> pa.Table:
    """Which windows also stand in a document with a smaller id."""
    ids, cells, hashes, _ = unpacked(table)
    same = np.unique(hashes, return_inverse=True)[1]
    first = np.full(same.max(initial=-1) + 1, LAST)
    np.minimum.at(first, same, ids)
    return answered(ids, cells, hashes, first[same] < ids)


def hashes_by_document(table: pa.Table) -> dict[int, np.ndarray]:
    ids, _, hashes, _ = unpacked(table)
    order = np.argsort(ids, kind="stable")
    edges = np.flatnonzero(np.diff(ids[order], prepend=-1 if not ids.size else ids[order[0]] - 1))
    return {int(ids[pick[0]]): hashes[pick] for pick in np.split(order, edges[1:]) if pick.size}


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of `size` places lie within `width` places from one of `starts` on."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, size), -1)
    return np.cumsum(change[:-1]) > 0


def repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the word sequences that repeat earlier documents, and the text without them.

    Words are what stands between blanks. A word is removed if it lies in a
    run of `window` words that also occurs, anywhere, in a document with a
    smaller id; runs are judged on the texts as they came. Returns the id
    column, n_words, n_removed, repeats (first word and length of every
    maximal repeat) and kept_text, the other words joined by a space. Null,
    empty and short texts lose nothing. Ids are whole numbers; a null id counts
    as the largest, and rows with equal ids don't count as earlier. An empty
    table gives no rows.

    The blocks of window / 2 words that tile each document form an index. Any
    repeat of `window` words contains a whole block, so probing the index with
    the rolling windows of that size finds it. Each hit is extended: all
    windows around it are compared with those around the block, and
    overlapping ones merge into maximal repeats. Hashes travel packed, sorted
    into as many ranges as the session has shuffle partitions; texts are
    shuffled once.
    """
    block, places = window // 2, parts(docs.sparkSession)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST)))
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(places)).cast("int").alias("to"), key.alias("id"),
                       F.col(text_col).cast("binary").alias("text"))

    def read(columns: list) -> Iterator[tuple[int, int, list[bytes]]]:
        for cell, own, text in zip(*columns):
            yield own.as_py(), cell.as_py(), (text.as_py() or b"").split()

    def rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[Entry]:
            for batch in batches:
                for own, cell, words in read(batch.columns):
                    hashes = window_hashes(word_hashes(words), block)
                    yield own, cell, hashes, np.arange(hashes.size) % block == 0
        yield from sent(entries(), places, short=True)

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        anchors = hashes_by_document(hits)
        def entries() -> Iterator[Entry]:
            for own, cell, words in read([texts.column(c) for c in ("to", "id", "text")]):
                if own in anchors and len(words) >= window:
                    hashes = word_hashes(words)
                    at = np.flatnonzero(np.isin(window_hashes(hashes, block) >> np.uint64(32), anchors[own]))
                    around = covered(np.maximum(at - (window - block), 0), window - block + 1, len(words) - window + 1 + window)
                    near = window_hashes(hashes, window)[around[:len(words) - window + 1]]
                    yield own, cell, near, np.zeros(near.size, bool)
        return pa.Table.from_batches(sent(entries(), places, short=False))

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        known = hashes_by_document(repeats)
        found: list[tuple] = []
        for own, _, words in read([texts.column(c) for c in ("to", "id", "text")]):
            spans, kept = [], words
            if own in known:
                starts = np.flatnonzero(np.isin(window_hashes(word_hashes(words), window), known[own]))
                gone = covered(starts, window, len(words))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans = [[int(a), int(b - a)] for a, b in edges]
                kept = [word for word, out in zip(words, gone.tolist()) if not out]
            found.append((own, len(words), len(words) - len(kept), spans, b" ".join(kept)))
        columns = list(zip(*found)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())), pa.binary()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        return pa.Table.from_arrays([*arrays[:4], arrays[4].cast(pa.string())], ["id", "n_words", "n_removed", "repeats", "kept_text"])

    by_place = lambda df: df.groupBy("to")
    hits = by_place(rows.mapInArrow(rolling, PARCEL_SCHEMA)).applyInArrow(probe_blocks, PARCEL_SCHEMA)
    near = by_place(rows).cogroup(by_place(hits)).applyInArrow(extend, PARCEL_SCHEMA)
    repeats = by_place(near).applyInArrow(match_windows, PARCEL_SCHEMA)
    done = by_place(rows).cogroup(by_place(repeats)).applyInArrow(
        cut, "id long, n_words long, n_removed long, repeats array<array<int>>, kept_text string")
    return done.select(F.when(F.col("id") < int(LAST), F.col("id")).alias(id_col), "n_words", "n_removed", "repeats", "kept_text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, with a checksum of what is left."""
    return repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
