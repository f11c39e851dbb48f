"""Predict the language of texts by their nearest n-gram centroid."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import crc_fold, row_columns, row_texts, text_key, unit_interval, whole_rows
from tally.llm.terms import gram_counts, inverse_frequencies, unit_vectors, weighted
from tally.sources.tables import read_table

DIMS = 2048
MADE = ["lang_pred", "score", "rejected"]
UNKNOWN = "und"
#: Texts per language that its centroids are fitted on, centroids per language, and rounds of clustering.
SAMPLE_PER_LANGUAGE = 1500
CENTROIDS = 4
ROUNDS = 12
#: A text is rejected if its similarity to the nearest centroid is below a share of the least similar sample of its
#: language and length class: whole texts from LONG bytes of letters on, and the first SHORT bytes of any text below.
#: Short texts vary more, so theirs is the smaller share.
REJECT_BELOW = (0.3, 0.6)
LONG = 128
SHORT = 16
#: ASCII letters in lower case; every other ASCII character as a space; other bytes as they are.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def letters(text: bytes | None) -> bytes:
    """The words of a text in lower case, without digits and ASCII punctuation; empty if it has no letter."""
    kept = b" ".join((text or b"").translate(LETTERS).split())
    if kept and not any(97 <= b <= 122 for b in set(kept)) and not any(map(str.isalpha, set(kept.decode(errors="ignore")))):
        return b""
    return kept and b" " + kept + b" "


def language_counts(text: bytes) -> np.ndarray:
    return gram_counts(letters(text), DIMS)


def cluster(rows: np.ndarray, wanted: int) -> np.ndarray:
    """Unit centroids of unit vectors by cosine.

    Starts from the row nearest the mean, then takes the row least like those
    taken, so the same rows give the same centroids.
    """
    centres = rows[[int(np.argmax(rows @ rows.mean(axis=0)))]]
    while len(centres) < min(wanted, len(rows)):
        centres = np.vstack([centres, rows[int(np.argmin((rows @ centres.T).max(axis=1)))]])
    for _ in range(ROUNDS):
        nearest = (rows @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        centres = unit_vectors(np.stack([rows[nearest == c].mean(axis=0) for c in used]))
    return centres[np.unique((rows @ centres.T).argmax(axis=1))]


def rejection_limits(texts: list[bytes], rows: np.ndarray, centres: np.ndarray, idf: np.ndarray) -> list[float]:
    """The similarity below which short and long texts are rejected, from sampled texts given as letters and vectors.

    Short texts are rare in most corpora, so the beginning of every text
    stands for one. Without a long text, long ones are held to the same.
    """
    starts = weighted([gram_counts(t[:SHORT], DIMS) for t in texts], idf)
    short = REJECT_BELOW[0] * float((starts @ centres.T).max(axis=1).min())
    long = np.array([len(t) >= LONG for t in texts])
    return [short, REJECT_BELOW[1] * float((rows[long] @ centres.T).max(axis=1).min()) if long.any() else short]


def fit_centroids(docs: DataFrame, learn: Column, idf: np.ndarray, id_col: str, text_col: str,
                  lang_col: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, centroids, rejection limits of short and long texts): one entry per centroid.

    The number of languages bounds what reaches the driver. Each language's
    sample is clustered in a task of its own.
    """
    known = docs.where(learn & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), text_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((0, DIMS), np.float32), np.zeros((0, 2))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    sample = known.where(unit_interval(F.col("key"), F.lit("sample")) < F.element_at(share, F.col("lang")))

    def fit(table: pa.Table) -> pa.Table:
        texts = [letters(t.as_py()) for t in table.column("text")]
        rows = weighted([gram_counts(t, DIMS) for t in texts], idf)
        used = rows.any(axis=1)
        texts, rows = [t for t, u in zip(texts, used) if u], rows[used]
        centres = cluster(rows, CENTROIDS) if texts else rows
        limits = [rejection_limits(texts, rows, centres, idf)] * len(centres) if texts else []
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(centres), pa.string()),
                         "centre": pa.array(list(centres), pa.list_(pa.float32())), "limits": pa.array(limits, pa.list_(pa.float64()))})

    found = sample.groupBy("lang").applyInArrow(fit, "lang string, centre array<float>, limits array<double>").collect()
    found.sort(key=lambda r: (r["lang"], r["centre"]))
    return ([r["lang"] for r in found], np.array([r["centre"] for r in found], np.float32).reshape(-1, DIMS),
            np.array([r["limits"] for r in found]).reshape(-1, 2))


def predicted_languages(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang") -> DataFrame:
    """Every row of `docs` as one column, `row`, with its lang_pred, score and rejected.

    Texts become normalised TF-IDF vectors of hashed three-byte sequences of
    their lower-cased words. Each language has several centroids, clustered
    from a hashed sample of about SAMPLE_PER_LANGUAGE rows; the nearest one by
    cosine (the score, 0 to 1) gives the language. Term weights count all rows
    to learn from: those where `learn` holds (default: all) and the language
    isn't null. The language column is read for learning alone.

    Null texts and texts without a letter are `und` with score 0, and
    rejected. Others are rejected if they lie much farther from their centroid
    than any sampled text of that language and of their length class, so texts
    in a language never learned go unless they are short. With nothing to
    learn from every row is `und`, and only those without letters are
    rejected. Long texts count as a whole. An empty table gives no rows.
    """
    learn = F.lit(True) if learn is None else learn
    idf = inverse_frequencies(
        docs.where(learn & F.col(lang_col).isNotNull()).select(F.col(text_col).cast("binary")), language_counts, DIMS)
    names, centres, limits = fit_centroids(docs, learn, idf, id_col, text_col, lang_col)
    model = docs.sparkSession.sparkContext.broadcast((names, np.ascontiguousarray(centres.T), limits, idf))
    rows = docs.select(whole_rows(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, centres, limits, idf = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = [letters(t.as_py()) for t in row_texts(part, text_col)]
                vectors = weighted([gram_counts(t, DIMS) for t in texts], idf)
                empty = ~vectors.any(axis=1)
                if names:
                    likeness = vectors @ centres
                    best = likeness.argmax(axis=1)
                    limit = limits[best, [int(len(t) >= LONG) for t in texts]]
                    score = np.clip(likeness.max(axis=1).astype(np.float64), 0, 1)
                    found, rejected = [UNKNOWN if e else names[b] for b, e in zip(best, empty)], empty | (score < limit)
                else:
                    found, score, rejected = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows), empty
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(found, pa.string()), pa.array(score), pa.array(rejected)], ["row", *MADE])

    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    return rows.mapInArrow(predict, schema)


def identify_languages(docs: DataFrame, learn: Column | None = None, **columns: str) -> DataFrame:
    """Add lang_pred, score and rejected to every row, in place of existing columns of these names; see predicted_languages."""
    return predicted_languages(docs, learn, **columns).select(*row_columns(docs, MADE), *MADE)


def drop_unknown_languages(docs: DataFrame, learn: Column | None = None, **columns: str) -> DataFrame:
    """`docs` without the rows that predicted_languages rejects; columns stay as they are."""
    return predicted_languages(docs, learn, **columns).where("NOT rejected").select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_fold("doc_id", 4) == 2
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
