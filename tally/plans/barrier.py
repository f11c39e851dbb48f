"""Barrier logs: participants entering rounds, and when each round's barrier lifted.

A participant's arrival in a round is its smallest seq there; a round is
complete once `threshold` distinct participants have arrived, at the
threshold-th arrival. Repeated identical rows change nothing: every step is
a min, max or distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.tables import read_table

THRESHOLD = 10


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "barrier_entries")


def arrivals(log: DataFrame) -> DataFrame:
    """First entry of each participant in each round: round_id, participant, seq, entered_at."""
    first = log.groupBy("round_id", "participant").agg(F.min(F.struct("seq", "entered_at")).alias("_a"))
    return first.select("round_id", "participant", F.col("_a.seq").alias("seq"), F.col("_a.entered_at").alias("entered_at"))


def completions(log: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Rounds reaching `threshold` arrivals: round_id, completed_seq, completed_at, participants."""
    arr = arrivals(log)
    by_round = Window.partitionBy("round_id")
    ranked = arr.withColumn("_k", F.row_number().over(by_round.orderBy("seq"))).withColumn(
        "participants", F.count(F.lit(1)).over(by_round)
    )
    return ranked.where(F.col("_k") == threshold).select(
        "round_id", F.col("seq").alias("completed_seq"), F.col("entered_at").alias("completed_at"), "participants"
    )


def complete_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return completions(entries(spark, data_dir))


def incomplete_rounds(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    return (
        entries(spark, data_dir)
        .groupBy("round_id")
        .agg(
            F.count_distinct("participant").alias("participants"),
            F.count_distinct("seq").alias("entries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("participants") < threshold)
    )


def seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def barrier_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from a round's earliest entry to the moment its barrier lifted."""
    log = entries(spark, data_dir)
    opened = log.groupBy("round_id").agg(F.min("entered_at").alias("_opened"))
    return completions(log).join(opened, "round_id").select(
        "round_id", seconds_between(F.col("completed_at"), F.col("_opened")).alias("wait_seconds")
    )


def repeated_barrier_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        entries(spark, data_dir)
        .groupBy("round_id", "participant")
        .agg(F.count_distinct("seq").alias("entries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("entries") > 1)
    )


def barrier_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose first arrival came after their round had completed."""
    log = entries(spark, data_dir)
    done = completions(log).select("round_id", "completed_seq")
    return arrivals(log).join(done, "round_id").where(F.col("seq") > F.col("completed_seq")).select(
        "round_id", "participant", "seq", "entered_at"
    )


# Reference SQL (DuckDB dialect) over a view named barrier_entries.
COMPLETE_GROUPS_SQL = """
WITH a AS (
  SELECT round_id, participant, min(seq) AS seq FROM barrier_entries GROUP BY round_id, participant
), r AS (
  SELECT a.*, row_number() OVER (PARTITION BY round_id ORDER BY seq) AS k,
         count(*) OVER (PARTITION BY round_id) AS participants FROM a
)
SELECT r.round_id, r.seq AS completed_seq,
       (SELECT min(e.entered_at) FROM barrier_entries e WHERE e.seq = r.seq) AS completed_at, r.participants
FROM r WHERE k = 10
"""

BARRIER_STRAGGLERS_SQL = """
WITH a AS (
  SELECT round_id, participant, min(seq) AS seq FROM barrier_entries GROUP BY round_id, participant
), r AS (
  SELECT a.*, row_number() OVER (PARTITION BY round_id ORDER BY seq) AS k FROM a
), c AS (SELECT round_id, seq AS completed_seq FROM r WHERE k = 10)
SELECT a.round_id, a.participant, a.seq, (SELECT min(e.entered_at) FROM barrier_entries e WHERE e.seq = a.seq)
FROM a JOIN c USING (round_id) WHERE a.seq > c.completed_seq
"""

INCOMPLETE_ROUNDS_SQL = """
SELECT round_id, count(DISTINCT participant) AS participants, count(DISTINCT seq) AS entries,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM barrier_entries GROUP BY round_id HAVING count(DISTINCT participant) < 10
"""

REPEATED_BARRIER_ENTRIES_SQL = """
SELECT round_id, participant, count(DISTINCT seq) AS entries, min(seq) AS first_seq, max(seq) AS last_seq
FROM barrier_entries GROUP BY round_id, participant HAVING count(DISTINCT seq) > 1
"""

BARRIER_WAIT_TIMES_SQL = """
WITH a AS (
  SELECT round_id, participant, min(seq) AS seq FROM barrier_entries GROUP BY round_id, participant
), r AS (
  SELECT a.*, row_number() OVER (PARTITION BY round_id ORDER BY seq) AS k FROM a
), o AS (SELECT round_id, min(entered_at) AS opened FROM barrier_entries GROUP BY round_id)
SELECT r.round_id,
       (epoch_us((SELECT min(e.entered_at) FROM barrier_entries e WHERE e.seq = r.seq)) - epoch_us(o.opened))
       / 1000000.0 AS wait_seconds
FROM r JOIN o USING (round_id) WHERE k = 10
"""
