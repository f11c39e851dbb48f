"""Whether listeners come back: who first played on a day, and how many of them played on each later day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.time import utc_date
from tally.plans.plays import clean_records
from tally.session import run_dir
from tally.sinks.tables import saved
from tally.streaming.play_history import CLEAN_PLAYS_SQL


def listener_days(plays: DataFrame) -> DataFrame:
    """(user_id, day) for every UTC day on which a listener played."""
    return plays.select("user_id", utc_date("landed_at").alias("day")).distinct()


def retention(days: DataFrame) -> DataFrame:
    """(first_day, day, listeners) from the first day of each group of listeners to the last day of any play.

    `days` has one row per listener and day. A listener brings one row per day
    at most, so no listener is too large for a task.
    """
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    active = days.join(first, "user_id").groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("listeners"))
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    every_day = first.select("first_day").distinct().select("first_day", F.explode(F.sequence("first_day", last)).alias("day"))
    return every_day.join(active, ["first_day", "day"], "left").fillna(0, ["listeners"])


def listener_retention(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Retention over all plays that count; the days of each listener are stored at `target`."""
    target = target or f"{run_dir(spark, 'retention')}/listener_days"
    return retention(saved(listener_days(clean_records(spark, data_dir)), target))


# Reference SQL (DuckDB dialect) over a view named play_lines.
LISTENER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({CLEAN_PLAYS_SQL})),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY user_id),
g AS (SELECT first_day, CAST(unnest(generate_series(first_day, (SELECT max(day) FROM a), INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT first_day FROM f))
SELECT first_day, day, count(a.user_id) AS listeners
FROM g LEFT JOIN (a JOIN f USING (user_id)) USING (first_day, day) GROUP BY first_day, day
"""
