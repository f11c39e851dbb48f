"""Score the quality of texts by the labels of their nearest neighbours in a latent space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import crc_fold, id_key, row_columns, row_texts, unit_interval, whole_rows
from tally.llm.terms import gram_counts, inverse_frequencies, unit_vectors, weighted
from tally.sources.tables import read_table

GRAMS = 2048
DIMS = GRAMS + 1
#: How much the share of repeated words weighs beside a single three-byte sequence.
REPEAT_WEIGHT = 8
LATENT = 64
#: Labelled texts that vote, at most about this many of each label; neighbours that count; score that means good.
SAMPLE_PER_LABEL = 2500
NEIGHBOURS = 15
GOOD_FROM = 0.3


def quality_counts(text: bytes) -> np.ndarray:
    """Three-byte sequences as they are written, and the percentage of words that repeat the one before."""
    words = text.split()
    repeated = 100 * sum(map(bytes.__eq__, words, words[1:])) // max(len(words), 1)
    return np.append(gram_counts(b" ".join(words), GRAMS), np.float32(repeated))


def vote(vectors: np.ndarray, voters: np.ndarray, labels: np.ndarray, prior: float) -> np.ndarray:
    """The mean label of each vector's nearest voters, weighted by their cosine; `prior` where none is alike."""
    likeness = vectors @ voters.T
    count = min(NEIGHBOURS, labels.size)
    near = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
    weights = np.clip(np.take_along_axis(likeness, near, axis=1), 0, None).astype(np.float64) ** 4
    total = weights.sum(axis=1)
    return np.where(total > 0, (weights * labels[near]).sum(axis=1) / np.where(total > 0, total, 1), prior)


def labelled_vectors(docs: DataFrame, labels: DataFrame, idf: np.ndarray, id_col: str, text_col: str,
                     label_col: str) -> tuple[np.ndarray, np.ndarray, float]:
    """(vectors, labels, mean label over all labelled rows): a hashed sample, equally many of either label if there are."""
    # A label without an id belongs to no text.
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_key(id_col).alias("key"), F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return np.zeros((0, DIMS), np.float32), np.zeros(0), 0.5
    share = F.lit(0.0)
    for label, n in sizes.items():
        share = F.when(F.col("label") == label, SAMPLE_PER_LABEL / n).otherwise(share)
    sample = known.where(unit_interval(F.col("key"), F.lit("sample")) < share)
    texts = docs.select(id_key(id_col).alias("key"), F.col(text_col).cast("binary").alias("text")).join(F.broadcast(sample), "key")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = weighted([quality_counts(t.as_py() or b"") for t in batch.column("text")], idf) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             ["key", "label", "vector"])

    found = texts.mapInArrow(vectors, "key string, label int, vector binary").toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    rows = np.frombuffer(b"".join(found.column("vector").to_pylist()), np.float32).reshape(-1, DIMS)
    mean = sum(label * n for label, n in sizes.items()) / sum(sizes.values())
    return rows, found.column("label").to_numpy().astype(np.float64), mean


def latent_axes(rows: np.ndarray) -> np.ndarray:
    """The directions that say most about the rows: the leading right singular vectors."""
    _, axes = np.linalg.eigh(rows.T @ rows)
    return np.ascontiguousarray(axes[:, ::-1][:, :LATENT], dtype=np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Add score (0 to 1, higher: label 1 is likelier) and predicted (1 from GOOD_FROM on) to every row.

    `labels` has ids and a 0/1 label; only its rows where `learn` holds are
    used. Texts become TF-IDF vectors of hashed three-byte sequences and of
    repeated words, projected on the LATENT leading directions of the labelled
    sample. The sample has at most about SAMPLE_PER_LABEL rows of each label,
    so what is broadcast has a fixed bound. Every document is compared with
    all of the sample, and the NEIGHBOURS most similar rows vote by
    similarity. Term weights count all documents.

    Null, empty and very short texts have no neighbours and get the mean
    label, as does every row if nothing is labelled. Existing columns of these
    names are replaced; an empty table stays empty.
    """
    labels = labels if learn is None else labels.where(learn)
    idf = inverse_frequencies(docs.select(F.col(text_col).cast("binary")), quality_counts, DIMS)
    idf[GRAMS] *= REPEAT_WEIGHT
    rows, marks, mean = labelled_vectors(docs, labels, idf, id_col, text_col, label_col)
    axes = latent_axes(rows)
    model = docs.sparkSession.sparkContext.broadcast((axes, unit_vectors(rows @ axes), marks, mean, idf))
    made = ["score", "predicted"]
    kept = docs.select(whole_rows(docs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes, voters, marks, mean, idf = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                vectors = unit_vectors(weighted([quality_counts(t.as_py() or b"") for t in row_texts(part, text_col)], idf) @ axes)
                found = vote(vectors, voters, marks, mean) if marks.size else np.full(part.num_rows, mean)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(np.clip(found, 0, 1))], ["row", "score"])

    schema = f"row {kept.schema['row'].dataType.simpleString()}, score double"
    return kept.mapInArrow(score, schema).select(*row_columns(docs, made), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc_fold("doc_id", 5) == 0
    return score_quality(docs, read_table(spark, data_dir, "labels"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
