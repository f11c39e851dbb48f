"""Language, quality and likelihood models and the tokenizer on held-out or made-up texts."""

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.bpe import VOCABULARY, encode_texts
from tally.llm.context_mixing import ORDERS, Contexts
from tally.llm.language_id import document_languages, identify_languages
from tally.llm import lm_scoring
from tally.llm.lm_scoring import context_totals, in_key_order, score_texts
from tally.llm.quality import document_quality, score_quality
from tally.llm.word_hashes import column_hashes, token_hashes, word_hashes

SCHEMA = "doc_id long, text string, lang string, score string, token_ids string"


def frame(spark, texts, lang=None):
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_languages_of_held_out_documents(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows) and sum(r.rejected for r in rows) < 0.01 * len(rows)


def test_texts_without_letters_and_strange_texts_are_rejected(spark):
    english = ["the cat sat on the mat and the dog ran off with the hat"] * 30
    docs = frame(spark, english, "en").union(frame(spark, [None, "", "12 + 3 = $$", "你好世界" * 30, "the hat " * 90_000]))
    got = {r.text: r for r in identify_languages(docs).collect()}
    assert [got[t].lang_pred for t in (None, "", "12 + 3 = $$")] == ["und"] * 3
    assert [t for t, r in got.items() if not r.rejected] == [english[0], "the hat " * 90_000]
    assert {r.lang_pred for r in identify_languages(frame(spark, ["a", None])).collect()} == {"und"}
    assert identify_languages(frame(spark, [])).collect() == []


def test_long_texts_in_languages_never_learned_are_rejected(spark, sf_mid):
    foreign = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
        "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler.",
    ]
    clean = ["Re.", "The and of that", "All human beings are born free and equal in dignity and rights. They are endowed with reason "
             "and conscience and should act towards one another in a spirit of brotherhood."]
    known = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang")
    extra = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(clean + [t * 3 for t in foreign])], known.schema)
    got = identify_languages(known.union(extra)).where("doc_id < 0").orderBy(F.desc("doc_id")).collect()
    assert [r.rejected for r in got] == [False] * len(clean) + [True] * len(foreign)


def test_a_column_of_words_has_the_hashes_of_its_words():
    words = [b"", b"the", "été".encode(), b"", b"x" * 3_000_000, b"the", b"of"]
    for chunks in ([words], [words[:2], [], words[2:]]):
        column = pa.chunked_array([pa.array(c, pa.binary()) for c in chunks])
        assert list(column_hashes(column)) == list(word_hashes(words))
        assert list(column_hashes(column.slice(1, 4))) == list(word_hashes(words[1:5]))
    assert column_hashes(pa.chunked_array([], pa.binary())).size == 0


def test_quality_of_held_out_labels(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rows = document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.9


def test_quality_without_labels_or_text(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(frame(spark, ["a b c", None, ""]), none).collect()} == {0.5}
    some = spark.createDataFrame([(0, 1), (1, 0), (1, 0), (2, None)], "doc_id long, quality int")
    rows = score_quality(frame(spark, ["good words here", "%%% $$$ !!!", None, "good words here too"]), some).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1, 0, 1, 1] and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(frame(spark, []), some).collect() == []


def test_token_counts_and_base_scores_match_plain_counting(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["the", "THE", "of", "café", "zebra", "x" * 70_000], [9, 3, 5, 2, 1, 0.01], k=rng.randrange(90))) for _ in range(80)]
    texts += [None, "", "never seen before"]
    words = [(t or "").encode().lower().split() + [b""] for t in texts]
    seen = Counter(w for i, own in enumerate(words) if i % 4 and i < 82 for w in own)
    total, distinct = sum(seen.values()), len(seen)
    got = score_texts(frame(spark, texts), (F.col("doc_id") % 4 != 0) & (F.col("doc_id") < 82)).orderBy("doc_id").collect()
    assert len(got) == len(texts)
    for row, own in zip(got, words):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + 1 + distinct)) for w in own))
        assert row.score < 0 and math.isfinite(row.score)
    # Common words cost less than a text of unseen ones.
    assert got[-1].score / got[-1].n_tokens < sum(r.score for r in got[:80]) / sum(r.n_tokens for r in got[:80])


def test_known_phrases_score_better_than_their_words_in_another_order(spark):
    phrase = "one way or another we will get there in the end".split()
    learned = [" ".join(phrase)] * 20 + [" ".join(random.Random(i).sample(phrase, 5)) for i in range(20)]
    docs = frame(spark, [*learned, " ".join(phrase), " ".join(reversed(phrase))])
    told, turned = score_texts(docs, F.col("doc_id") < 40).where("doc_id >= 40").orderBy("doc_id").collect()
    assert told.base_score == pytest.approx(turned.base_score) and told.score > turned.score + 3


def test_context_counts_are_those_of_plain_counting(spark):
    rng = random.Random(4)
    words = {bytes(rng.choices(b"abcdefgh", k=rng.randrange(9))): rng.randrange(5) for _ in range(3000)}
    plain = Counter()
    past = lambda word, i, k: (b" " * k + word)[i:i + k]
    for word, n in words.items():
        for i, byte in enumerate(word + b" "):
            for k in ORDERS:
                plain[k, past(word, i, k)] += n
                plain[k, past(word, i, k), byte] += n
    table = spark.createDataFrame([(i % 3, bytearray(w), n) for i, (w, n) in enumerate(words.items())], "place int, word binary, n long")
    totals = context_totals(table, 5)
    own = [w for i, w in enumerate(words) if i % 3 == 1]
    found, rows = Contexts(own), in_key_order(totals.where("place = 1").toArrow())
    for word, start in zip(own, found.starts):
        for i, byte in enumerate(word + b" "):
            for k, place in zip(ORDERS, found.place[:, start + i]):
                assert (rows[place, 0], rows[place, 8]) == (plain[k, past(word, i, k)], plain[k, past(word, i, k), byte])


def test_likelihoods_without_training_texts(spark):
    rows = score_texts(frame(spark, ["ab", None]), F.lit(False)).orderBy("doc_id").collect()
    # Bits of the letters, the blank after the word and the end.
    assert [round(r.score / math.log10(0.5)) for r in rows] == [32, 8]
    assert score_texts(frame(spark, [])).collect() == []


def test_encoding_matches_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library, rng = Tokenizer.from_file(path), random.Random(7)
    texts = [None, "", " ", "It's we'LL don't", "<|endoftext|>a<|startoftext|> b", "a" * 3000, "İ ΣΑΣ é 你好 \U0001f642", "word " * 40_000]
    texts += ["".join(rng.choices("abcdeinthros' .,0-9ßé你́\t\x1c", k=rng.randrange(60))) for _ in range(400)]
    rows = encode_texts(frame(spark, texts), path, decode=True).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(frame(spark, []), path).collect() == []


@pytest.mark.parametrize("texts", [[], [b""], [b"", b" one", b"two  ", b"\t\n"], [b"a\x0bb\x0cc\rd", b"\xc2\xa0 \x1c"]])
def test_tokens_are_hashed_like_words(texts):
    words = [[*text.split(), b""] for text in texts]
    hashes, sizes = token_hashes(texts)
    assert hashes.tolist() == word_hashes([w for own in words for w in own]).tolist() and sizes.tolist() == [len(w) for w in words]


def test_mixing_weights_are_fitted_on_every_word(spark, monkeypatch):
    fitted, fit = [], lm_scoring.fit_weights

    def counted(words, totals):
        fitted.append(words.count())
        return fit(words, totals)

    monkeypatch.setattr(lm_scoring, "fit_weights", counted)
    docs = spark.range(400).selectExpr("id AS doc_id", "array_join(transform(sequence(id * 1000, id * 1000 + 999), x -> string(x)), ' ') AS text")
    assert score_texts(docs).where("score < 0").count() == 400
    assert fitted == [400_001]
