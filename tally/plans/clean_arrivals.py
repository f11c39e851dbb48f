"""The clean arrivals table: usable records under one spelling of each country, month and way of entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.arrivals import ARRIVAL_RECORDS_SQL, MODES, month_number, normalized, records
from tally.session import run_dir

CELL = ["year", "month_no", "mode"]


def with_clean_fields(recs: DataFrame) -> DataFrame:
    """Add country_key, month_no and mode, and the first reason why a record is unusable (null if it isn't)."""
    modes = F.create_map(*[F.lit(x) for label in MODES.values() for x in (label.lower(), label)])
    fields = recs.select(
        "*", normalized(F.col("country")).alias("country_key"), month_number(F.col("month")).alias("month_no"),
        modes[normalized(F.col("wayin"))].alias("mode"),
    )
    return fields.withColumn(
        "reason",
        F.when(F.coalesce(F.col("country_key"), F.lit("")) == "", "country")
        .when(F.col("year").isNull(), "year")
        .when(F.col("month_no").isNull(), "month")
        .when(F.col("mode").isNull(), "wayin")
        .when(F.col("count").isNull(), "count"),
    )


def clean_totals(usable: DataFrame) -> DataFrame:
    """Records and total per country, year, month and way of entry.

    A country goes by the spelling that most of its records have, the first in
    byte order among equals. The spellings are weighed over totals, so a
    country that holds most records still brings few rows to its window.
    """
    per_spelling = usable.groupBy("country_key", F.trim("country").alias("country"), *CELL).agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("total")
    )
    uses = F.sum("records").over(Window.partitionBy("country_key", "country"))
    best = F.min(F.struct(-F.col("_uses"), "country")).over(Window.partitionBy("country_key"))
    named = per_spelling.withColumn("_uses", uses).withColumn("country", best["country"])
    return named.groupBy("country", F.col("year"), F.col("month_no").alias("month"), F.col("mode").alias("wayin")).agg(
        F.sum("records").alias("records"), F.sum("total").alias("total")
    )


def clean_arrivals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean totals and, with reasons, the unusable records below `target`; return the totals."""
    target = target or run_dir(spark, "clean-arrivals")
    recs = with_clean_fields(records(spark, data_dir))
    recs.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason").write.parquet(
        f"{target}/quarantine"
    )
    totals = clean_totals(recs.where(F.col("reason").isNull()))
    totals.write.parquet(f"{target}/totals")
    return spark.read.schema(totals.schema).parquet(f"{target}/totals")


# Reference SQL (DuckDB dialect) over a view named arrival_lines.
CLEAN_ARRIVALS_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}), names AS (
  SELECT i AS month, lower(strftime(make_date(2000, i, 1), '%B')) AS name FROM range(1, 13) t(i)
), u AS (
  SELECT lower(trim(country)) AS k, trim(country) AS country, year, names.month, lower(trim(wayin)) AS w, count
  FROM r JOIN names ON lower(trim(r.month)) IN (names.name, names.name[1:3])
  WHERE year IS NOT NULL AND count IS NOT NULL AND trim(country) <> '' AND lower(trim(wayin)) IN ('air', 'land', 'sea', 'river')
), s AS (
  SELECT k, country, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, country) AS pos FROM u GROUP BY k, country
)
SELECT s.country, year, CAST(month AS INTEGER) AS month, upper(w[1]) || w[2:] AS wayin, count(*) AS records,
       CAST(sum(count) AS BIGINT) AS total
FROM u JOIN s USING (k) WHERE pos = 1
GROUP BY s.country, year, month, w
"""
