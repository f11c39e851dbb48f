"""Mix document sources to target weights by repeating or thinning documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.common import row_columns, stored, text_key, unit_interval, whole_rows
from tally.sources.tables import read_table


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson distribution of `mean`: chances of at most 0, 1, 2, ... events.

    Terms are built as logarithms, so large means don't underflow. The last
    step lies more than ten standard deviations above the mean.
    """
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean) - F.log(k.cast("double"))
        total = F.element_at(state["steps"], -1) + F.exp(log)
        return F.struct(log.alias("log"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"]))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, power: float,
                     text_col: str, source_col: str) -> DataFrame:
    """(source, rate): how often a document of each source should appear on average.

    rate = target share * all bytes / bytes of the source. Without `weights`
    the target share is proportional to bytes ** `power`.
    """
    spark = docs.sparkSession
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        wanted = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
        sizes = sizes.join(wanted, F.col("source").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    everything = Window.partitionBy(F.lit(0))
    share = F.try_divide("weight", F.sum("weight").over(everything))
    return sizes.select("source", F.coalesce(share * F.sum("size").over(everything) / F.col("size"), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, power: float = 0.5,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", numbered: bool = True) -> DataFrame:
    """Repeat each document a Poisson-distributed number of times, then shuffle everything.

    Each source then fills its target share of the output's bytes, and the
    output is about as large as the input. `weights` maps a source (None: rows
    without one) to its weight; sources left out get none. By default weights
    are proportional to source bytes ** `power`, which lifts small sources.
    The number of copies follows from the seed, the id and the text alone, so a
    rerun or retried task gives the same rows. Returns the columns of `docs`
    and, if `numbered`, `copy` (from 1; an existing column of that name is
    replaced).

    Null and empty texts count as one byte, and texts of any length as a whole.
    Rows without an id are drawn by their texts. Repeated rows are repeated alike.
    An empty table, or weights that match no source, gives no rows.
    """
    rates = repetition_rates(docs, weights, power, text_col, source_col).select(
        "source", poisson_steps(F.col("rate")).alias("steps")).where("steps IS NOT NULL")
    # As a stored table the rates have a known size, and Spark broadcasts them if they are small.
    rates = stored(rates, "repetition-rates")
    rows = docs.select(whole_rows(docs), F.col(source_col).cast("string").alias("of"), text_key(id_col, text_col).alias("key"))
    drawn = unit_interval(F.col("key"), F.lit(seed))
    copies = F.size(F.filter("steps", lambda step: step < F.col("drawn")))
    repeated = (
        rows.withColumn("drawn", drawn).join(rates, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("copies", copies).where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    place = F.xxhash64("key", "copy", F.lit(seed))
    mixed = repeated.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select(*row_columns(docs, ["copy"]), "copy") if numbered else mixed.select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that a source's share follows the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
