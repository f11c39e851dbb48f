"""Byte-pair encoding and decoding of whole texts by a tokenization automaton."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.common import row_columns, row_texts, whole_rows
from tally.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Distinct pieces of text whose ids a Python worker remembers, and bytes of ids it hands back at a time.
PIECES_KEPT = 300_000
WORDS_KEPT = 50_000
BYTES_PER_BATCH = 4_000_000
#: Keys for labels beside the one-character keys of the places that follow.
INNER, LAST = 0, 1


class MergeAutomaton:
    """A deterministic automaton over tokens that accepts a word's one correct split.

    It starts with one state and an arc for every symbol. Each merge a + b -> ab,
    in order, puts in a gadget: the state after `a` loses its arc `b`; every
    state that still has an arc `a` gets an arc `ab`, which leads to a copy of
    the state after `b` as it is by then. A copy shares the arcs of its original
    and only notes when it was made. An arc is looked up through these notes
    once, then read from a table.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str) -> None:
        # Labels by character: under INNER the label that ends here within a word, under LAST the one that ends the word.
        self.spelled: dict = {}
        for label, number in vocabulary.items():
            place = self.spelled
            for character in label.removesuffix(word_end):
                place = place.setdefault(character, {})
            if not word_end or not label.endswith(word_end):
                place[INNER] = number
            if label.endswith(word_end):
                place[LAST] = number
        self.longest = max(map(len, vocabulary), default=0)
        self.size = max(vocabulary.values(), default=0) + 1
        self.removed: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        self.arcs: dict[int, bool] = {}
        for time, (a, b) in enumerate(merges):
            self.removed.setdefault((vocabulary[a], vocabulary[b]), time)
            self.halves.setdefault(vocabulary[a + b], (vocabulary[a], vocabulary[b], time))

    def find_arc(self, state: int, label: int) -> bool:
        """Whether the gadgets left an arc `label` at the state after token `state`."""
        copied = len(self.removed) + 1
        while True:
            own, added = label, len(self.removed) + 1
            while True:
                gone = self.removed.get((state, own))
                if gone is not None and gone < copied and gone <= added:
                    return False
                if own not in self.halves:
                    break
                own, _, added = self.halves[own]
            if state not in self.halves:
                return True
            _, state, copied = self.halves[state]

    def split(self, word: str) -> list[int]:
        """The labels along the accepted path that spells `word`."""
        path, turns, dead, at, size, arcs, choices = [], [], set(), 0, len(word), self.arcs, None
        while at < size:
            if choices is None:
                # Every label that fits from here on, shortest first.
                choices, place, end = [], self.spelled, at
                for character in word[at:at + self.longest]:
                    if character not in place:
                        break
                    place = place[character]
                    end += 1
                    kind = INNER if end < size else LAST
                    if kind in place and end not in dead:
                        choices.append((end, place[kind]))
            while choices:
                end, label = choices.pop()
                if path:
                    step = path[-1] * self.size + label
                    if step not in arcs:
                        arcs[step] = self.find_arc(path[-1], label)
                    if not arcs[step]:
                        continue
                path.append(label)
                turns.append((at, choices))
                at, choices = end, None
                break
            else:
                # Only one path leads to a place in a word, so a place without a way on stays dead.
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word!r}")
                dead.add(at)
                path.pop()
                at, choices = turns.pop()
        return path


class WordIds(dict):
    """Blank-free pieces of text to the bytes of their token ids, filled in as they turn up."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model, added = parsed["model"], parsed["added_tokens"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain BPE vocabularies are supported")
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only added tokens that match as they are written are supported")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.added = {t["content"]: t["id"] for t in added}
        self.cut = re.compile("|".join(map(re.escape, self.added)) or "(?!)")
        rules = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        self.split = lru_cache(maxsize=WORDS_KEPT)(self.automaton.split)
        # Most words are plain letters; these rules are skipped for them if they do no more than lower-case such a word.
        self.plain_words = self.words_of(ascii_letters) == [ascii_letters.lower()]
        # The same holds for a plain word and one mark after it, if the rules part the two.
        self.marks = {ord(mark): self.split(mark) for mark in ".,;:!?" if self.words_of(ascii_letters + mark) == [ascii_letters.lower(), mark]}
        names = {i: name.encode() + b" " for name, i in (model["vocab"] | self.added).items()}
        labels = [names.get(i, b" ") for i in range(max(names) + 1)]
        self.label_text = np.frombuffer(b"".join(labels), np.uint8)
        self.label_size = np.array([*map(len, labels)], np.int32)
        self.label_start = np.cumsum(self.label_size, dtype=np.int32) - self.label_size

    def words_of(self, text: str) -> list[str]:
        """The words that the vocabulary's own rules make of `text`, in its alphabet of bytes."""
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]

    def __missing__(self, piece: bytes) -> bytes:
        if self.plain_words and piece.isalpha():
            ids = self.split(piece.lower().decode())
        elif piece[-1] in self.marks and piece[:-1].isalpha():
            ids = self.split(piece[:-1].lower().decode()) + self.marks[piece[-1]]
        else:
            text, ids, at = piece.decode(), [], 0
            for match in self.cut.finditer(text):
                ids += [i for word in self.words_of(text[at:match.start()]) for i in self.split(word)]
                ids.append(self.added[match.group()])
                at = match.end()
            ids += [i for word in self.words_of(text[at:]) for i in self.split(word)]
        self[piece] = packed = array("i", ids).tobytes()
        return packed

    def encode(self, text: bytes, pieces_kept: int = PIECES_KEPT) -> np.ndarray:
        if len(self) > pieces_kept:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The labels of `ids`, joined as the vocabulary's decoder does when it names no rule: by a space."""
        size = self.label_size[ids]
        end = np.cumsum(size, dtype=np.int64)
        place = np.repeat(self.label_start[ids] - end + size, size) + np.arange(end[-1] if end.size else 0)
        return self.label_text[place].tobytes()[:-1]


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The automaton of a vocabulary, kept for the life of a Python worker."""
    return WordIds(definition)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", decode: bool = False,
                 pieces_kept: int = PIECES_KEPT) -> DataFrame:
    """Add token_ids, the ids of the whole text, and with `decode` also decoded, the text they give back.

    `tokenizer_path` names a BPE vocabulary file (JSON) that the driver can
    read. No tokens are put around the text; strings of the vocabulary's own
    special tokens in a text become those tokens. Null and empty texts have no
    ids and decode to empty text. Existing columns of these names are replaced;
    an empty table stays empty. Each text is encoded on its own and whole.
    A Python worker remembers the ids of `pieces_kept` pieces of text, at about
    250 bytes each; more save time where workers have memory to spare.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    made = ["token_ids", *["decoded"] * decode]
    rows = docs.select(whole_rows(docs))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        for batch in batches:
            start, size, ids, texts = 0, 0, [], []
            for i, text in enumerate(row_texts(batch, text_col)):
                found = words.encode(text.as_py() or b"", pieces_kept)
                ids.append(found)
                if decode:
                    texts.append(words.decode(found))
                size += found.nbytes
                if size > BYTES_PER_BATCH or i == batch.num_rows - 1:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    columns = [batch.column("row").slice(start, len(ids)), lists, *[pa.array(texts, pa.binary()).cast(pa.string())] * decode]
                    yield pa.RecordBatch.from_arrays(columns, ["row", *made])
                    start, size, ids, texts = i + 1, 0, [], []

    schema = f"row {rows.schema['row'].dataType.simpleString()}, token_ids array<int>" + ", decoded string" * decode
    return rows.mapInArrow(encode, schema).select(*row_columns(docs, made), *made)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    coded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path, decode=True, pieces_kept=700_000)
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
