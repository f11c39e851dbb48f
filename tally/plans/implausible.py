"""Arrival counts far from what their country usually reports, most likely typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.medians import group_medians
from tally.plans.arrivals import ARRIVAL_RECORDS_SQL, records
from tally.plans.clean_arrivals import with_clean_fields
from tally.session import run_dir
from tally.sinks.tables import saved

#: Makes the median deviation of normally distributed values equal their standard deviation.
NORMAL = 0.6745
LIMIT = 3.5


def usual_levels(levels: DataFrame, target: str) -> DataFrame:
    """(country_key, usual, spread): the median level of each country and the median distance from it.

    `levels` has (country_key, level, n) for n records each.
    """
    usual = group_medians(levels, "country_key", "level", "n", "usual")
    apart = saved(levels.join(usual, "country_key").withColumn("apart", F.abs(F.col("level") - F.col("usual"))), f"{target}/distances")
    spread = group_medians(apart, "country_key", "apart", "n", "spread")
    return apart.select("country_key", "usual").distinct().join(spread, "country_key")


def implausible_arrivals(spark: SparkSession, data_dir: str, target: str | None = None, limit: float = LIMIT) -> DataFrame:
    """Records whose count is more than `limit` usual deviations from their country's median, for review.

    Counts are compared as logarithms, as they range from single visitors to
    millions. Only usable records count, and negative counts aren't judged. A
    country whose records are mostly equal has no usual deviation, so none of
    its records is listed. Below `target`, `review` gets the listed records and
    `totals` the clean totals without them.
    """
    target = target or run_dir(spark, "implausible-arrivals")
    usable = saved(with_clean_fields(records(spark, data_dir)).where("reason IS NULL").select(
        "line_id", "country_key", F.trim("country").alias("country"), "year", F.col("month_no").alias("month"),
        F.col("mode").alias("wayin"), "count", F.when(F.col("count") >= 0, F.log(F.col("count").cast("double") + 1)).alias("level"),
    ), f"{target}/usable")
    spellings = usable.groupBy("country_key", "country").agg(F.count(F.lit(1)).alias("uses"))
    names = spellings.groupBy("country_key").agg(F.min(F.struct(-F.col("uses"), "country"))["country"].alias("country"))
    levels = saved(usable.where("level IS NOT NULL").groupBy("country_key", "level").agg(F.count(F.lit(1)).alias("n")), f"{target}/levels")
    countries = names.join(usual_levels(levels, target), "country_key", "left")
    score = F.when(F.col("spread") > 0, NORMAL * (F.col("level") - F.col("usual")) / F.col("spread"))
    judged = saved(usable.drop("country").join(countries, "country_key").withColumn("score", score), f"{target}/judged")
    listed = F.coalesce(F.abs("score") > limit, F.lit(False))
    judged.where(~listed).groupBy("country", "year", "month", "wayin").agg(
        F.count(F.lit(1)).alias("records"), F.sum("count").alias("total")).write.parquet(f"{target}/totals")
    return saved(judged.where(listed).select("line_id", "country", "count", "score"), f"{target}/review")


# Reference SQL (DuckDB dialect) over a view named arrival_lines.
IMPLAUSIBLE_ARRIVALS_SQL = f"""
WITH r AS ({ARRIVAL_RECORDS_SQL}), names AS (
  SELECT lower(strftime(make_date(2000, i, 1), '%B')) AS name FROM range(1, 13) t(i)
), u AS (
  SELECT line_id, lower(trim(country)) AS k, trim(country) AS country, count
  FROM r JOIN names ON lower(trim(r.month)) IN (names.name, names.name[1:3])
  WHERE year IS NOT NULL AND count IS NOT NULL AND trim(country) <> '' AND lower(trim(wayin)) IN ('air', 'land', 'sea', 'river')
), s AS (
  SELECT k, country FROM u GROUP BY k, country QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, country) = 1
), x AS (SELECT line_id, k, count, ln(count + 1) AS x FROM u WHERE count >= 0),
m AS (SELECT k, median(x) AS m FROM x GROUP BY k),
d AS (SELECT k, m, median(abs(x - m)) AS d FROM x JOIN m USING (k) GROUP BY k, m)
SELECT line_id, s.country, count, {NORMAL} * (x - m) / d AS score
FROM x JOIN d USING (k) JOIN s USING (k) WHERE d > 0 AND abs({NORMAL} * (x - m) / d) > {LIMIT}
"""
