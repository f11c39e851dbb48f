"""Monthly arrivals a year ahead, by the method that has served each country best so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.clean_arrivals import clean_arrivals
from tally.session import run_dir

FORECASTS = "country string, month int, method string, forecast double"
#: Each method is judged by how well it would have forecast this many of the latest years.
JUDGED_YEARS = 10


def candidates(levels: np.ndarray) -> dict[str, np.ndarray]:
    """Forecasts for the twelve months after `levels`, one row of twelve per year, by each method."""
    last = levels[-1]
    steps = np.median(np.diff(levels, axis=0), axis=0) if len(levels) > 1 else np.zeros(12)
    same_month = {f"median of {n} years": np.median(levels[-n:], axis=0) for n in (3, 5, 10, 30)}
    return {"last year": last, "last year and usual growth": last + steps, **same_month, "any month": np.full(12, np.median(levels[-10:]))}


def next_year(totals: np.ndarray) -> tuple[str, np.ndarray]:
    """The method with the least mean error over past years, and its forecast. Errors are between logarithms."""
    levels = np.log1p(totals)
    errors = dict.fromkeys(candidates(levels), 0.0)
    for year in range(max(1, len(levels) - JUDGED_YEARS), len(levels)):
        for method, guess in candidates(levels[:year]).items():
            errors[method] += np.abs(guess - levels[year]).sum()
    best = min(errors, key=errors.get)
    return best, np.expm1(np.maximum(candidates(levels)[best], 0))


def forecast_months(totals: DataFrame, first: int, last: int) -> DataFrame:
    """(country, month, method, forecast) for the year after `last`, learned from the years `first` to `last`.

    `totals` has country, year, month and total; a month without a row is 0.
    """
    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        known = np.zeros((last - first + 1, 12))
        known[rows["year"] - first, rows["month"] - 1] = rows["total"]
        method, months = next_year(known)
        return pd.DataFrame({"country": rows["country"].iloc[0], "month": range(1, 13), "method": method, "forecast": months})

    return totals.where(F.col("year").between(first, last)).groupBy("country").applyInPandas(forecast, FORECASTS)


def forecast_arrivals(spark: SparkSession, data_dir: str, target: str | None = None, first: int = 1989,
                      tested: int = 2015) -> DataFrame:
    """Each country's monthly arrivals in the year `tested`, forecast from the years before it, beside the actual ones.

    Below `target` go the clean totals, the forecasts for the year after
    `tested` (learned from it too) and accuracy: the mean error, and what it
    would be with the totals of the year before as forecasts.
    """
    target = target or run_dir(spark, "forecast")
    totals = clean_arrivals(spark, data_dir, f"{target}/clean").groupBy("country", "year", "month").agg(
        F.greatest(F.sum("total"), F.lit(0)).alias("total"))
    forecast_months(totals, first, tested).write.parquet(f"{target}/forecasts")
    of_year = lambda year, name: totals.where(F.col("year") == year).select("country", "month", F.col("total").alias(name))
    tests = forecast_months(totals, first, tested - 1).join(of_year(tested, "actual"), ["country", "month"], "left").join(
        of_year(tested - 1, "repeated"), ["country", "month"], "left").fillna(0, ["actual", "repeated"])
    tests.write.parquet(f"{target}/tests")
    stored = spark.read.schema(tests.schema).parquet(f"{target}/tests")
    error = lambda guess: F.avg(F.abs(F.log((F.col(guess) + 1) / (F.col("actual") + 1))))
    stored.agg(error("forecast").alias("mean_error"), error("repeated").alias("mean_error_repeating_last_year")).write.parquet(f"{target}/accuracy")
    return stored.select("country", "month", "forecast", "actual")
