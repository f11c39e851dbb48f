"""Score texts by a language model learned from the corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import crc_fold, dealt, parts, stored
from tally.llm.context_mixing import Contexts, Mixer, path_totals
from tally.llm.word_hashes import BASE, column_hashes, mixed, token_hashes
from tally.sources.tables import read_table

#: Bytes of text that one task holds at a time, about, so that its memory doesn't depend on the corpus.
CELL_BYTES = 12 << 20
LN_10 = np.log(10)

#: What a place sends to have its keys summed up.
ASKED = "piece int, place int, keys binary, counts binary"


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, the first byte of every one first, so that small numbers compress well."""
    return np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T.tobytes()


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def by_piece(place: int, keys: np.ndarray, counts: np.ndarray, pieces: int) -> pa.Table:
    """A place's sorted distinct keys, as steps from one to the next, and their counts, cut into ranges of the hash."""
    piece = ((keys >> np.uint64(40)) * np.uint64(pieces) >> np.uint64(24)).astype(np.int32)
    used, first = np.unique(piece, return_index=True)
    return pa.table({"piece": pa.array(used), "place": pa.array(np.full(used.size, place, np.int32)),
                     "keys": pa.array((packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, first[1:])), pa.binary()),
                     "counts": pa.array(map(packed, np.split(counts, first[1:])), pa.binary())})


def summed(asked: DataFrame, totals: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Give every place the totals of its own keys, made from the sorted keys of all places and their summed counts."""
    def add_up(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(k.as_py(), np.uint64)) for k in table.column("keys")]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpacked(c.as_py()) for c in table.column("counts")]), keys.size).astype(np.int64)
        found, ends = totals(keys, counts), np.cumsum([a.size for a in asked])
        return pa.table({"piece": table.column("piece"), "place": table.column("place"),
                         "totals": pa.array((packed(found[at[end - a.size:end]]) for a, end in zip(asked, ends)), pa.binary())})

    return asked.groupBy("piece").applyInArrow(add_up, "piece int, place int, totals binary")


def context_totals(words: DataFrame, pieces: int) -> DataFrame:
    """What follows each context in all words, for every place of the (place, word, n) rows that needs it.

    Places send the distinct contexts of their words with their counts. These
    are summed up by ranges of the context hash, and each place gets back the
    totals of its own contexts, in the order of their keys. The contexts held
    grow with the vocabulary, and no place holds all of them.
    """
    def ask(table: pa.Table) -> pa.Table:
        found = Contexts(table.column("word").to_pylist())
        return by_piece(table.column("place")[0].as_py(), found.keys, found.occurrences(table.column("n").to_numpy()), pieces)

    return summed(words.groupBy("place").applyInArrow(ask, ASKED), path_totals)


def lowered(texts: pa.ChunkedArray) -> list[bytes]:
    return [text.as_py().lower() for text in texts]


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; the end of a text stands before the next one's first word."""
    return mixed(np.roll(tokens, 1) * np.uint64(BASE) + tokens)


def pair_totals(rows: DataFrame, pieces: int) -> DataFrame:
    """How often each pair of neighbouring tokens occurs in the texts to learn from, for every cell that needs it."""
    def ask(table: pa.Table) -> pa.Table:
        tokens, sizes = token_hashes(lowered(table.column("text")))
        learn = np.repeat(table.column("learn").to_numpy(), sizes)
        keys, at = np.unique(pair_keys(tokens), return_inverse=True)
        return by_piece(table.column("cell")[0].as_py(), keys, np.bincount(at[learn], minlength=keys.size), pieces)

    return stored(summed(rows.groupBy("cell").applyInArrow(ask, ASKED), lambda keys, counts: counts), "pair-totals")


def mixed_online(chances: np.ndarray) -> np.ndarray:
    """The log10 chance of each token of a text, from one row of log10 chances per predictor.

    A predictor's weight is its share in the tokens read so far, so a text
    that follows known phrases soon trusts them, and one that doesn't stops.
    The first row is finite. A predictor that knows nothing at a place has nan
    there, and the others take its weight.
    """
    top = np.fmax.reduce(chances)
    knows = ~np.isnan(chances)
    # Natural exponents and logarithms take a fraction of the time of decimal ones.
    ratio = np.where(knows, np.exp((chances - top) * LN_10), 0)
    weights = knows / knows.sum(axis=0)
    for _ in range(2):
        shares = weights * ratio
        shares /= shares.sum(axis=0)
        weights = (1 + np.cumsum(shares, axis=1) - shares) * knows
        weights /= weights.sum(axis=0)
    return top + np.log((weights * ratio).sum(axis=0)) / LN_10


def in_key_order(totals: pa.Table) -> np.ndarray:
    """The totals that a place got back, one row per key."""
    return np.concatenate([unpacked(t.as_py(), np.float32).reshape(-1, 9) for t in totals.sort_by("piece").column("totals")])


def fit_weights(words: DataFrame, totals: DataFrame) -> np.ndarray | None:
    """The mixing weights, refined online over the learned words of each place and averaged; None without any."""
    def refine(table: pa.Table, totals: pa.Table) -> pa.Table:
        mixer, found, n = Mixer(), Contexts(table.column("word").to_pylist()), table.column("n").to_numpy()
        mixer.learn(found, in_key_order(totals), n)
        flat, seen = mixer.weights.ravel(), float((n > 0).sum())
        return pa.table({"weight": pa.array(range(flat.size + 1), pa.int32()), "value": pa.array([*flat * seen, seen])})

    found = words.groupBy("place").cogroup(totals.groupBy("place")).applyInArrow(refine, "weight int, value double")
    values = np.array([r["value"] for r in sorted(found.groupBy("weight").agg(F.sum("value").alias("value")).collect())])
    return (values[:-1] / values[-1]).reshape(Mixer().weights.shape) if values.size and values[-1] else None


def score_texts(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how likely its text is, under a model of the rows where `learn` holds (default: all).

    Texts are lower-cased (A-Z) and cut into words at blanks; an end closes
    each and counts as a token. Returns the id column, n_tokens, n_known
    (tokens that occur in the texts learned from), train_tokens, base_score
    (log10 of add-one smoothed token shares), score (the mixing model's log10
    probability) and bits_per_byte. Null and empty texts are one end. With
    nothing to learn from, every bit is a toss-up. Rows with equal or null ids
    are scored like others; an empty table gives no rows.

    A text that was learned from is predicted from its own counts too, so it
    scores higher than an unseen one alike; compare scores within either kind.

    Texts are scored in reading order. Three predictors are mixed, with weights
    that follow the text: the token's spelling, its share of all tokens, and
    its share of what follows the token before it. Spellings are priced once
    for each distinct word. Documents are dealt into cells; a cell sends the
    words and the pairs it needs, with its counts, and gets back prices and
    totals. What is gathered so grows with the corpus, in tables that are never
    in one place.
    """
    learn = F.lit(True) if learn is None else F.coalesce(learn, F.lit(False))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    places = max(parts(docs.sparkSession), size // CELL_BYTES + 1)
    # The texts are shuffled once, here, and read three times.
    rows = dealt(docs.select(F.pmod(F.xxhash64(F.col(id_col), F.crc32(text)), F.lit(places)).cast("int").alias("cell"),
                             F.col(id_col).alias("id"), text.alias("text"), learn.alias("learn")), "cell", places, "scored_texts")

    def count(table: pa.Table) -> pa.Table:
        seen, others = Counter(), {b""}
        for text, known in zip(table.column("text"), table.column("learn").to_pylist()):
            (seen if known else others).update(text.as_py().lower().split())
            seen[b""] += known
        for word in others - seen.keys():
            seen[word] = 0
        return pa.table({"cell": pa.array(np.full(len(seen), table.column("cell")[0].as_py(), np.int32)),
                         "word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    needed = rows.groupBy("cell").applyInArrow(count, "cell int, word binary, n long")
    # Words and the totals of their contexts lie in buckets by place, so fitting and pricing both read them without a shuffle.
    words = dealt(needed.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("cell").alias("cells")).withColumn(
        "place", F.pmod(F.xxhash64("word"), F.lit(places)).cast("int")), "place", places, "word_counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, base = np.int64(total["n"]), np.log10(total["n"] + total["distinct"] + 1)
    totals = dealt(context_totals(words.select("place", "word", "n"), 2 * places), "place", places, "context_totals")
    weights = fit_weights(words.select("place", "word", "n"), totals)

    def price(table: pa.Table, totals: pa.Table) -> pa.Table:
        costs = Mixer(weights).log10_chances(Contexts(table.column("word").to_pylist()), in_key_order(totals))
        return table.select(["word", "n", "cells"]).append_column("cost", pa.array(costs.astype(np.float32)))

    priced = words.groupBy("place").cogroup(totals.groupBy("place")).applyInArrow(
        price, "word binary, n long, cells array<int>, cost float").select(F.explode("cells").alias("cell"), "word", "n", "cost")

    pairs = pair_totals(rows, 2 * places).withColumnRenamed("place", "cell")

    def add_up(texts: pa.Table, needed: pa.Table) -> pa.Table:
        spelled = pc.is_valid(needed.column("word"))
        prices, totals = needed.filter(spelled), needed.filter(pc.invert(spelled))
        n, cost = prices.column("n").to_numpy(), prices.column("cost").to_numpy()
        names = ["id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
        if not texts.num_rows:
            return pa.Table.from_arrays([texts.column("id"), *[pa.array(np.zeros(0))] * 5], names)
        # Words are looked up by their hash; every text ends with an empty word, which also stands before the next one.
        hashes, sizes = token_hashes(lowered(texts.column("text")))
        place = pc.index_in(pa.array(hashes), value_set=pa.array(column_hashes(prices.column("word")))).to_numpy()
        pair, ends = np.unique(pair_keys(hashes), return_inverse=True)[1], np.cumsum(sizes)
        del hashes
        with np.errstate(divide="ignore", invalid="ignore"):
            often, common = np.log10(n), np.log10(n / tokens)
            together = np.log10(np.concatenate([unpacked(t.as_py()) for t in totals.sort_by("piece").column("totals")]))
            after = together[pair]
            after -= often[np.roll(place, 1)]
        del pair, together
        score = np.empty(sizes.size)
        for i, (start, end) in enumerate(zip(ends - sizes, ends)):
            own = place[start:end]
            score[i] = mixed_online(np.stack([cost[own], common[own], after[start:end]])).sum()
        per_text = lambda values: np.add.reduceat(values[place], ends - sizes)
        size = np.maximum(pc.binary_length(texts.column("text")).to_numpy(), 1)
        columns = sizes, per_text((n > 0).astype(np.int64)), per_text(np.log10(n + 1) - base), score, -score * np.log2(10) / size
        return pa.Table.from_arrays([texts.column("id"), *map(pa.array, columns)], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("cell").cogroup(priced.unionByName(pairs, allowMissingColumns=True).groupBy("cell")).applyInArrow(
        add_up, f"id {kind}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
    ).select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total["n"]).cast("long").alias("train_tokens"),
             "base_score", "score", "bits_per_byte")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the text of every document is under a model of six sevenths of them."""
    held_out = crc_fold("doc_id", 7) == 2
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
