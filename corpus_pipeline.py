"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored as Parquet and read again as the next one's `docs`. All but the last
return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tally.llm.bpe import VOCABULARY, encode_texts
from tally.llm.common import stored
from tally.llm.exact_dedup import drop_exact_duplicates
from tally.llm.language_id import drop_unknown_languages
from tally.llm.mixing import mix_sources
from tally.llm.simhash import drop_near_duplicates
from tally.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, or unlike any language seen in the corpus."""
    return drop_unknown_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: three-word shingles, three bits apart."""
    return drop_near_duplicates(docs, width=3, distance=3)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that a source's share follows the square root of its size."""
    return mix_sources(docs, numbered=False)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below `data_dir`; the last one's result isn't stored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
