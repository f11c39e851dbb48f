"""Hashes of words and of every window of consecutive words, computed in whole arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that a long text needs a few arrays of this length and of its word count.
SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(20).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64, for i below `size`."""
    if _tables[0].size < size:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            _tables[i] = np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, base, np.uint64))])
    return _tables[0], _tables[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ values >> np.uint64(33)) * np.uint64(factor)
    return values ^ values >> np.uint64(33)


def sums_between(terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of terms[start:end] for each pair, the same wherever the terms stand."""
    up, down = powers(terms.size + 1)
    before = np.concatenate([[np.uint64(0)], np.cumsum(terms * up[:terms.size])])
    return mixed((before[ends] - before[starts]) * down[starts])


def hashes_within(text: bytes | pa.Buffer, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of text[start:end] for each pair, which come in order and don't overlap."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < starts.size:
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE)))
        part = np.frombuffer(text, np.uint8, ends[to - 1] - starts[at], starts[at])
        found.append(sums_between(SYMBOLS[part], starts[at:to] - starts[at], ends[at:to] - starts[at]))
        at = to
    return np.concatenate(found)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    return hashes_within(b" ".join(words), np.concatenate([[0], ends[:-1] + 1]) if len(words) else ends, ends)


def column_hashes(words: pa.ChunkedArray) -> np.ndarray:
    """word_hashes of a column of bytes without nulls, read where they lie."""
    words = pa.concat_arrays([pa.array([], pa.large_binary()), *words.cast(pa.large_binary()).chunks])
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset:words.offset + len(words) + 1] if len(words) else np.zeros(1, np.int64)
    return hashes_within(data or b"", ends[:-1], ends[1:])


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of `texts`, each text closed by that of an empty word, and how many each text has."""
    joined = b" ".join([b"", *texts, b""])
    # Blanks are marked, and words start and end where the mark changes.
    edges = np.flatnonzero(np.diff(BLANK[np.frombuffer(joined, np.uint8)].view(np.int8))) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    found = np.full(starts.size + len(texts), word_hashes([b""])[0])
    found[np.arange(starts.size) + np.repeat(np.arange(len(texts)), words)] = hashes_within(joined, starts, ends)
    return found, words + 1


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every window of `width` consecutive words, given the words' hashes."""
    count = words.size - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    starts = np.arange(count)
    return sums_between(words, starts, starts + width)
