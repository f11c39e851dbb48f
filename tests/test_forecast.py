"""Arrival forecasts: accuracy on a year that the model hasn't seen, and how methods are chosen."""

import math

import numpy as np
from pyspark.sql import functions as F

from tally.plans.forecast import FORECASTS, forecast_arrivals, forecast_months, next_year


def mean_error(rows, guess):
    return sum(abs(math.log((guess(r) + 1) / (r["actual"] + 1))) for r in rows) / len(rows)


def test_forecasts_beat_repeating_last_year(spark, sf_mid, scratch):
    rows = forecast_arrivals(spark, sf_mid, scratch + "/out").collect()
    totals = spark.read.parquet(f"{scratch}/out/clean/totals").where("year BETWEEN 1989 AND 2015").groupBy("country", "year", "month").agg(
        F.greatest(F.sum("total"), F.lit(0)).alias("total")).collect()
    known = {(r.country, r.year, r.month): r.total for r in totals}
    assert {(r.country, r.month) for r in rows} == {(r.country, m) for r in totals if r.year < 2015 for m in range(1, 13)}
    assert all(r.actual == known.get((r.country, 2015, r.month), 0) and 0 <= r.forecast < math.inf for r in rows)
    accuracy = spark.read.parquet(f"{scratch}/out/accuracy").first()
    assert math.isclose(accuracy.mean_error, mean_error(rows, lambda r: r.forecast))
    assert math.isclose(accuracy.mean_error_repeating_last_year, mean_error(rows, lambda r: known.get((r.country, 2014, r.month), 0)))
    assert accuracy.mean_error <= accuracy.mean_error_repeating_last_year
    assert spark.read.parquet(f"{scratch}/out/forecasts").count() == 12 * len({r.country for r in totals})


def test_later_years_change_no_forecast(spark):
    # Made-up totals; a year after the last one learned from is far off.
    rows = [("Avalon", y, m, 100 * m + y % 3) for y in range(2001, 2011) for m in range(1, 13)]
    schema = "country string, year int, month int, total long"
    learned = lambda extra: sorted(forecast_months(spark.createDataFrame(rows + extra, schema), 2001, 2010).collect())
    assert learned([]) == learned([("Avalon", 2011, 1, 10**9), ("Eld", 2011, 1, 5)])
    assert [r.month for r in learned([])] == list(range(1, 13))
    assert forecast_months(spark.createDataFrame([], schema), 2001, 2010).collect() == [] and "forecast" in FORECASTS


def test_the_method_follows_the_series():
    growing = np.outer(1.3 ** np.arange(12), np.arange(1, 13)) * 1000
    method, months = next_year(growing)
    assert method == "last year and usual growth" and np.allclose(months, growing[-1] * 1.3, rtol=0.01)
    # Made-up noise around a constant level: a median is better than last year's value.
    noise = np.exp(np.random.default_rng(5).normal(6, 1, (20, 12)))
    assert next_year(noise)[0] not in ("last year", "last year and usual growth")
    assert np.array_equal(next_year(np.zeros((1, 12)))[1], np.zeros(12))
