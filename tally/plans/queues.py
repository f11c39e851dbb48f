"""Work queues: items created by many producers and the consumers' claims on them.

Items are the distinct seq values of the items table (a repeated seq is a
redelivered copy). Deduplication shuffles by seq once; the joins with the
claims that follow are keyed by seq too, so they reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.time import utc_hour
from tally.operators.aggregate import rank_within
from tally.operators.numbering import count_overtakers, number_rows, previous_value
from tally.session import run_dir
from tally.sources.tables import read_table

ITEM_COLUMNS = ["seq", "queue_name", "producer_id", "producer_seq", "payload", "enqueued_at"]


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_items").dropDuplicates(["seq"])


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_claims")


def first_takes(claim_log: DataFrame) -> DataFrame:
    """Per claimed seq, the earliest non-null taken_at (null when all are null)."""
    return claim_log.groupBy("seq").agg(F.min("taken_at").alias("taken_at"))


def merged_log(item_rows: DataFrame, borders_from: DataFrame | None = None) -> DataFrame:
    """One ordered log per queue with gapless positions by seq, hot queues split by seq range."""
    return number_rows(item_rows, "seq", by=["queue_name"], name="pos", borders_from=borders_from).select(
        "queue_name", "pos", "seq", "producer_id", "producer_seq", "payload", "enqueued_at"
    )


def merge_ordered(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the merged log of all queues as a table, at `target` or below the shared folder, and read it."""
    target = target or f"{run_dir(spark, 'merged-log')}/queue_log"
    log = merged_log(items(spark, data_dir), borders_from=read_table(spark, data_dir, "queue_items"))
    log.write.parquet(target)
    return spark.read.schema(log.schema).parquet(target)


def pending(item_rows: DataFrame, claim_log: DataFrame) -> DataFrame:
    return item_rows.join(claim_log.select("seq"), "seq", "left_anti")


def next_pending(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Per queue, the n oldest untaken items, pos 1..n by seq."""
    waiting = pending(items(spark, data_dir), claims(spark, data_dir))
    ranked = rank_within(waiting, ["queue_name"], [F.col("seq")], n)
    return ranked.select("queue_name", F.col("pos").cast("int"), "seq", "producer_id", "payload", "enqueued_at")


def pending_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    taken = claims(spark, data_dir).select("seq").distinct().withColumn("_taken", F.lit(True))
    marked = items(spark, data_dir).join(taken, "seq", "left")
    waiting = F.col("_taken").isNull()
    return marked.groupBy("queue_name", "producer_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(waiting).alias("pending"),
        F.min(F.when(waiting, F.col("seq"))).alias("oldest_pending_seq"),
    )


def double_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        claims(spark, data_dir)
        .groupBy("seq")
        .agg(F.count_distinct("consumer").alias("consumers"), F.min("taken_at").alias("first_taken_at"))
        .where(F.col("consumers") > 1)
    )


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    known = read_table(spark, data_dir, "queue_items").select("seq")
    return claims(spark, data_dir).distinct().join(known, "seq", "left_anti").select("seq", "consumer", "taken_at")


def producer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "queue_items").where(F.col("producer_id").isNotNull())
    return rows.select("producer_id", "producer_seq").dropDuplicates()


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of a producer's counter (1..max) that never reached the queue."""
    counters = producer_counters(spark, data_dir)
    stepped = previous_value(counters, "producer_seq", by=["producer_id"], name="_prev",
                             borders_from=read_table(spark, data_dir, "queue_items"))
    start = F.coalesce(F.col("_prev"), F.lit(0)) + 1
    return stepped.where(F.col("producer_seq") > start).select(
        "producer_id",
        start.alias("gap_start"),
        (F.col("producer_seq") - 1).alias("gap_end"),
        (F.col("producer_seq") - start).alias("missing"),
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "queue_items").where(F.col("producer_id").isNotNull())
    per = rows.groupBy("producer_id").agg(
        F.max("producer_seq").alias("last_seq"), F.count_distinct("producer_seq").alias("received")
    )
    missing = F.col("last_seq") - F.col("received")
    return per.select("producer_id", "last_seq", "received", missing.alias("missing"), (missing == 0).alias("complete"))


def latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    took = first_takes(claims(spark, data_dir).where(F.col("taken_at").isNotNull()))
    joined = items(spark, data_dir).join(took, "seq")
    seconds = (F.unix_micros("taken_at") - F.unix_micros("enqueued_at")) / F.lit(1_000_000.0)
    return joined.select("queue_name", "seq", seconds.alias("latency"))


def claim_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per queue, approximate p50/p90/p99 of enqueue-to-first-take seconds (rank error about n/accuracy)."""
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    per = latencies(spark, data_dir).groupBy("queue_name").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return per.select("queue_name", "items", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def claim_latency_by_consumer(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per consumer, the queue items it took and how fast, to spot slow consumers.

    A consumer's latency for an item is its own earliest non-null taken_at
    minus the item's enqueued_at; claims naming no item are left out. Columns:
    consumer, items (distinct items it took), first_takes (items where its
    take is the earliest of all consumers, ties counting for each), and
    approximate p50/p90/p99 seconds (rank error about items/accuracy). All
    joins are keyed by seq; the quantiles combine map-side, so a consumer
    holding most claims is summarized in every task before the shuffle.
    """
    taken = claims(spark, data_dir).where(F.col("taken_at").isNotNull())
    own = taken.groupBy("consumer", "seq").agg(F.min("taken_at").alias("taken_at"))
    first = first_takes(taken).withColumnRenamed("taken_at", "_first")
    joined = items(spark, data_dir).select("seq", "enqueued_at").join(own, "seq").join(first, "seq")
    seconds = (F.unix_micros("taken_at") - F.unix_micros("enqueued_at")) / F.lit(1_000_000.0)
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    per = joined.groupBy("consumer").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("taken_at") == F.col("_first"), 1)).alias("first_takes"),
        q.alias("_q"),
    )
    return per.select(
        "consumer", "items", "first_takes",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def claims_per_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims(spark, data_dir).groupBy("consumer").agg(
        F.count_distinct("seq").alias("items"),
        F.min("taken_at").alias("first_taken_at"),
        F.max("taken_at").alias("last_taken_at"),
    )


def overtaken_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items left waiting while newer ones of their queue were taken, and by how many of those.

    An item without a claim still waits; items whose claims all lack a time are left out.
    """
    known = items(spark, data_dir).select("queue_name", "seq")
    takes = first_takes(claims(spark, data_dir)).withColumn("_claimed", F.lit(True))
    placed = known.join(takes, "seq", "left").where("_claimed IS NULL OR taken_at IS NOT NULL")
    counted = count_overtakers(placed.select("queue_name", "seq", "taken_at"), "seq", "taken_at", by=["queue_name"])
    return counted.where(F.col("overtaken_by") > 0)


def hour(c):
    return utc_hour(c)


def queue_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per queue and UTC hour: items created, items first taken, backlog at the hour's end.

    Every item yields a created event and, once taken, a taken event; one
    aggregation counts both per hour. The running totals then run over the
    hourly table, which grows with the time covered, not with the items.
    """
    item_rows = items(spark, data_dir).select("seq", "queue_name", "enqueued_at")
    took = first_takes(claims(spark, data_dir).where(F.col("taken_at").isNotNull()))
    events = item_rows.join(took, "seq", "left").select(
        "queue_name",
        F.explode(F.array(
            F.struct(hour("enqueued_at").alias("hour_start"), F.lit(1).alias("c"), F.lit(0).alias("t")),
            F.struct(hour("taken_at").alias("hour_start"), F.lit(0).alias("c"), F.lit(1).alias("t")),
        )).alias("e"),
    ).where(F.col("e.hour_start").isNotNull())
    hourly = events.groupBy("queue_name", F.col("e.hour_start").alias("hour_start")).agg(
        F.sum("e.c").cast("long").alias("created"), F.sum("e.t").cast("long").alias("taken")
    )
    span = hourly.groupBy("queue_name").agg(
        F.min(F.when(F.col("created") > 0, F.col("hour_start"))).alias("_from"), F.max("hour_start").alias("_to")
    )
    grid = span.select(
        "queue_name", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    ).withColumn("_in_grid", F.lit(True))
    flows = grid.join(hourly, ["queue_name", "hour_start"], "full").na.fill(0, ["created", "taken"])
    running = Window.partitionBy("queue_name").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    out = flows.withColumn("backlog", F.sum(F.col("created") - F.col("taken")).over(running))
    return out.where(F.col("_in_grid")).select("queue_name", "hour_start", "created", "taken", "backlog")


# Reference SQL (DuckDB dialect) over views queue_items and queue_claims.
ITEMS_SQL = "SELECT DISTINCT * FROM queue_items"

MERGE_ORDERED_SQL = f"""
WITH i AS ({ITEMS_SQL})
SELECT queue_name, row_number() OVER (PARTITION BY queue_name ORDER BY seq) AS pos,
       seq, producer_id, producer_seq, payload, enqueued_at FROM i
"""

NEXT_PENDING_SQL = f"""
WITH i AS ({ITEMS_SQL}), w AS (
  SELECT * FROM i WHERE seq NOT IN (SELECT seq FROM queue_claims)
)
SELECT queue_name, pos, seq, producer_id, payload, enqueued_at FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY queue_name ORDER BY seq) AS INTEGER) AS pos FROM w) x
WHERE pos <= 100
"""

FEED_GAPS_SQL = """
WITH c AS (SELECT DISTINCT producer_id, producer_seq FROM queue_items WHERE producer_id IS NOT NULL),
l AS (SELECT producer_id, producer_seq,
             coalesce(lag(producer_seq) OVER (PARTITION BY producer_id ORDER BY producer_seq), 0) AS prev FROM c)
SELECT producer_id, prev + 1 AS gap_start, producer_seq - 1 AS gap_end, producer_seq - prev - 1 AS missing
FROM l WHERE producer_seq > prev + 1
"""

QUEUE_BACKLOG_HOURLY_SQL = f"""
WITH i AS ({ITEMS_SQL}),
t AS (SELECT seq, min(taken_at) AS taken_at FROM queue_claims WHERE taken_at IS NOT NULL GROUP BY seq),
it AS (SELECT i.seq, queue_name, enqueued_at, t.taken_at FROM i LEFT JOIN t USING (seq)),
span AS (SELECT queue_name, date_trunc('hour', min(enqueued_at)) AS f,
                date_trunc('hour', greatest(max(enqueued_at), coalesce(max(taken_at), max(enqueued_at)))) AS t
         FROM it GROUP BY queue_name),
grid AS (SELECT queue_name, unnest(generate_series(f, t, INTERVAL 1 HOUR)) AS hour_start FROM span)
SELECT g.queue_name, g.hour_start,
  (SELECT count(*) FROM it WHERE it.queue_name = g.queue_name AND date_trunc('hour', enqueued_at) = g.hour_start) AS created,
  (SELECT count(*) FROM it WHERE it.queue_name = g.queue_name AND date_trunc('hour', taken_at) = g.hour_start) AS taken,
  (SELECT count(*) FROM it WHERE it.queue_name = g.queue_name AND enqueued_at < g.hour_start + INTERVAL 1 HOUR)
  - (SELECT count(*) FROM it WHERE it.queue_name = g.queue_name AND taken_at < g.hour_start + INTERVAL 1 HOUR) AS backlog
FROM grid g
"""

PENDING_BY_PRODUCER_SQL = f"""
WITH i AS ({ITEMS_SQL}),
m AS (SELECT i.*, seq IN (SELECT seq FROM queue_claims) AS taken FROM i)
SELECT queue_name, producer_id, count(*) AS items, count(*) FILTER (WHERE NOT taken) AS pending,
       min(seq) FILTER (WHERE NOT taken) AS oldest_pending_seq
FROM m GROUP BY ALL
"""

DOUBLE_CLAIMS_SQL = """
SELECT seq, count(DISTINCT consumer) AS consumers, min(taken_at) AS first_taken_at
FROM queue_claims GROUP BY seq HAVING count(DISTINCT consumer) > 1
"""

ORPHAN_CLAIMS_SQL = "SELECT DISTINCT seq, consumer, taken_at FROM queue_claims WHERE seq NOT IN (SELECT seq FROM queue_items)"

FEED_COMPLETENESS_SQL = """
SELECT producer_id, max(producer_seq) AS last_seq, count(DISTINCT producer_seq) AS received,
       max(producer_seq) - count(DISTINCT producer_seq) AS missing,
       max(producer_seq) = count(DISTINCT producer_seq) AS complete
FROM queue_items WHERE producer_id IS NOT NULL GROUP BY producer_id
"""

CLAIMS_PER_CONSUMER_SQL = """
SELECT consumer, count(DISTINCT seq) AS items, min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at
FROM queue_claims GROUP BY consumer
"""

DRAIN_QUEUE_ONCE_SQL = f"SELECT seq, queue_name, producer_id, producer_seq, payload, enqueued_at FROM ({ITEMS_SQL})"

OVERTAKEN_ITEMS_SQL = """
WITH c AS (SELECT seq, min(taken_at) AS taken_at FROM queue_claims GROUP BY seq),
i AS (
  SELECT DISTINCT q.queue_name, q.seq, c.taken_at FROM queue_items q LEFT JOIN c USING (seq)
  WHERE c.seq IS NULL OR c.taken_at IS NOT NULL
)
SELECT a.queue_name, a.seq, a.taken_at, count(*) AS overtaken_by
FROM i a JOIN i b ON a.queue_name = b.queue_name AND b.seq > a.seq AND b.taken_at < coalesce(a.taken_at, 'infinity')
GROUP BY ALL
"""
