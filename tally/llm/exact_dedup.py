"""Exact duplicates of whole texts, found through an extendible-hash index on shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import BLANKS, id_key, stored, whole_rows
from tally.sources.tables import read_table

#: Entries a bucket holds before it splits, and hash bits the directory can grow to.
BUCKET_ENTRIES = 1_000_000
MAX_DEPTH = 14


def without_blanks(text: Column) -> Column:
    """`text` with every blank deleted; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int) -> list[int]:
    """The directory: for each slot of `max_depth` hash bits, the number of its bucket.

    All slots start in one bucket. While some bucket holds more than
    `capacity` entries, the directory doubles: one more bit is read, and the
    overfull buckets split in two. Buckets are numbered in key order.
    """
    buckets, depth = [(0, 1 << max_depth)], 0
    size = lambda b: sum(counts.get(slot, 0) for slot in range(*b))
    overfull = {b for b in buckets if size(b) > capacity}
    while overfull and depth < max_depth:
        depth += 1
        halves = {b: [(b[0], sum(b) // 2), (sum(b) // 2, b[1])] for b in overfull}
        buckets = [half for b in buckets for half in halves.get(b, [b])]
        overfull = {half for b in halves.values() for half in b if size(half) > capacity}
    return [number for number, b in enumerate(buckets) for _ in range(*b)]


def build_index(docs: DataFrame, id_col: str, text_col: str, capacity: int, max_depth: int) -> DataFrame:
    """Store one entry per row, in files of the bucket that its hash falls in.

    An entry has the 64-bit hash that addresses it, and what is compared
    within a chain of equal hashes: the SHA-256 bytes and length of the text.
    Texts are read once and never shuffled.
    """
    spark, text = docs.sparkSession, without_blanks(F.col(text_col))
    entries = stored(docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        F.xxhash64(text).alias("hash"), F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("digest"),
    ), "text-entries").withColumn("slot", F.shiftrightunsigned("hash", 64 - max_depth).cast("int"))
    # Copies share one hash, which no split can part, so a bucket's size is its number of different hashes.
    counts = entries.select("slot", "hash").distinct().groupBy("slot").count()
    directory = split_buckets({r["slot"]: r["count"] for r in counts.collect()}, capacity, max_depth)
    slots = spark.createDataFrame(list(enumerate(directory)), "slot int, bucket int")
    return stored(entries.join(F.broadcast(slots), "slot").drop("slot").repartition("bucket", F.col("hash") % 64), "text-index")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_entries: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """One row per document: the copy of its text that stays, and how many copies there are.

    Texts are equal when they are the same after all blanks are deleted; null
    counts as empty. The longest original text stays (in characters), then the
    smallest id. Returns the id column, keep_id, group_size, kept, text_sha256
    and n_chars (of the original text). Rows that repeat an id keep one of them; a null id is the last
    to stay. An empty table gives no rows.

    The directory has at most 2**max_depth slots whatever the input, so it can
    be broadcast. Entries of equal texts are summed up where they are read, so
    a text with very many copies sends a row per task.
    """
    index = build_index(docs, id_col, text_col, bucket_entries, max_depth)
    chain = ["bucket", "hash", "n_bytes", "digest"]
    order = F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "row")
    best = index.groupBy(*chain).agg(F.count(F.lit(1)).alias("group_size"), F.min(order).alias("best"))
    return index.join(best, chain).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"), "n_chars")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose text another row keeps; columns stay as they are.

    See exact_duplicates for which row stays. Rows that repeat both id and
    text count as copies too, and so do texts without an id.
    """
    found = exact_duplicates(docs, id_col, text_col)
    key = ["_key", "_digest", "_chars"]
    kept = found.where("kept").select(id_key(id_col).alias("_key"), F.col("text_sha256").alias("_digest"), F.col("n_chars").alias("_chars"))
    rows = docs.select(whole_rows(docs), id_key(id_col).alias("_key"), F.sha2(without_blanks(F.col(text_col)), 256).alias("_digest"),
                       F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars"))
    return rows.join(kept, key, "left_semi").dropDuplicates(key).select("row.*")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays in the corpus."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
