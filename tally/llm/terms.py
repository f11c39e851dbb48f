"""TF-IDF vectors of hashed byte n-grams, for models that read whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes hashed at a time, so that a very long text needs no more memory than this asks for.
SLICE = 1 << 20


def gram_counts(text: bytes, dims: int) -> np.ndarray:
    """How often each of `dims` hash values occurs among the three-byte sequences of `text`."""
    counts = np.zeros(dims, dtype=np.float32)
    for at in range(0, max(len(text) - 2, 0), SLICE):
        code = np.frombuffer(text, np.uint8, min(SLICE + 2, len(text) - at), at).astype(np.uint32)
        code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(12) & np.uint32(dims - 1), minlength=dims)
    return counts


def document_frequencies(texts: DataFrame, counts: Callable[[bytes], np.ndarray], dims: int) -> tuple[np.ndarray, int]:
    """In how many rows of `texts` (one binary column) each term occurs, and the number of rows.

    Every task sends one sum per term, and the driver gets `dims` totals.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:dims] += counts(text.as_py() or b"") > 0
            total[dims] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims + 1)), pa.array(total)], ["term", "n"])

    sums = np.zeros(dims + 1, dtype=np.int64)
    for row in texts.mapInArrow(add_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row["term"]] = row["n"]
    return sums[:dims], int(sums[dims])


def inverse_frequencies(texts: DataFrame, counts: Callable[[bytes], np.ndarray], dims: int) -> np.ndarray:
    """The weight of each term: the rarer among the rows of `texts`, the higher."""
    found, rows = document_frequencies(texts, counts, dims)
    return np.log((1 + rows) / (1 + found)).astype(np.float32) + 1


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def weighted(counts: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors, one per text."""
    return unit_vectors(np.log1p(np.stack(counts)) * idf)
