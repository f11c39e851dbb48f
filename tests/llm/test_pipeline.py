"""The corpus pipeline on made-up documents, some without ids and with columns named like the stages' own."""

import os
import random

import corpus_pipeline
from tally.llm.bpe import VOCABULARY
from tokenizers import Tokenizer

SCHEMA = "doc_id long, source string, lang string, text string, score int, Rejected string, copy int, fp string, row int, _key int"


def test_stages_keep_columns_and_rows_without_ids(spark, scratch):
    rng = random.Random(4)
    words = "the and of that river stone walked under bright morning market people house window small green".split()
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(400)]
    # Made-up copies: one differs in blanks only, one has another last word, and some texts have no letter.
    rows = [*texts, texts[0].replace(" ", "  "), texts[1] + " end", "1 2 3", "", None]
    table = [(i if i % 2 else None, "abc"[i % 3 // (1 + i % 2)], "en", t, i, f"r{i}", -i, "f", i, 7) for i, t in enumerate(rows)]
    spark.createDataFrame(table, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch).collect()
    given = {(r[3], *r[4:]): r for r in table}
    assert all((r.text, r.score, r.Rejected, r.copy, r.fp, r.row, r._key) in given for r in got)
    kept = {r.text for r in got}
    assert not kept & {"1 2 3", "", None, texts[0]} and len(kept & {texts[1], rows[401]}) <= 1
    # Sources of about equal size are repeated once on average, so about 1 - 1/e of all rows stay, with or without an id.
    for missing in (True, False):
        stay = {r.text for r in got if (r.doc_id is None) == missing}
        assert 0.5 < len(stay) / 200 < 0.85
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert all(list(r.token_ids) == encoder.encode(r.text, add_special_tokens=False).ids for r in got)
