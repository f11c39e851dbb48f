"""Barrier and queue reports against DuckDB reference SQL and brute force."""

import pytest
from pyspark.sql import functions as F

from tally.operators.numbering import count_overtakers, number_rows, previous_value
from tally.plans import barrier as B
from tally.plans import queues as Q
from tests.helpers import assert_same, duck, rows_of


@pytest.mark.parametrize(
    "query, sql",
    [
        (B.complete_groups, B.COMPLETE_GROUPS_SQL),
        (B.barrier_stragglers, B.BARRIER_STRAGGLERS_SQL),
        (B.incomplete_rounds, B.INCOMPLETE_ROUNDS_SQL),
        (B.repeated_barrier_entries, B.REPEATED_BARRIER_ENTRIES_SQL),
        (Q.merge_ordered, Q.MERGE_ORDERED_SQL),
        (Q.next_pending, Q.NEXT_PENDING_SQL),
        (Q.feed_gaps, Q.FEED_GAPS_SQL),
        (Q.overtaken_items, Q.OVERTAKEN_ITEMS_SQL),
        (Q.queue_backlog_hourly, Q.QUEUE_BACKLOG_HOURLY_SQL),
    ],
)
def test_against_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sql, sf_mid)


def test_wait_times_never_negative(spark, sf_mid):
    waits = B.barrier_wait_times(spark, sf_mid)
    assert waits.count() == B.complete_groups(spark, sf_mid).count()
    assert waits.where(F.col("wait_seconds") < 0).count() == 0


def test_numbering_is_gapless_across_many_ranges(spark):
    # Made-up keys: one hot group and a few small ones, numbered with tiny ranges.
    rows = [("hot" if i % 3 else f"g{i % 7}", i * 7 + (i % 5)) for i in range(3000)] + [(None, 5), (None, 9)]
    df = spark.createDataFrame(rows, "grp string, k long")
    out = number_rows(df, "k", by=["grp"], name="pos", ranges=12).collect()
    groups = {}
    for r in out:
        groups.setdefault(r.grp, []).append((r.k, r.pos))
    for members in groups.values():
        members.sort()
        assert [p for _, p in members] == list(range(1, len(members) + 1))
    prev = previous_value(df, "k", by=["grp"], name="prev", ranges=12).collect()
    for r in prev:
        keys = sorted(k for k, _ in groups[r.grp])
        i = keys.index(r.k)
        assert r.prev == (keys[i - 1] if i else None)


def test_latency_quantiles_rank_bounds(spark, sf_mid):
    lat = Q.latencies(spark, sf_mid)
    per_queue = {}
    for r in lat.collect():
        per_queue.setdefault(r.queue_name, []).append(r.latency)
    for r in Q.claim_latency_quantiles(spark, sf_mid).collect():
        values = sorted(per_queue[r.queue_name])
        assert r["items"] == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert any(abs(k - target) <= 0.01 * len(values) for k in ranks)


CONSUMER_TAKES_SQL = """
WITH i AS (SELECT DISTINCT seq, enqueued_at FROM queue_items),
     c AS (SELECT consumer, seq, min(taken_at) AS taken_at FROM queue_claims
           WHERE taken_at IS NOT NULL GROUP BY ALL),
     f AS (SELECT seq, min(taken_at) AS first FROM c GROUP BY seq)
SELECT consumer, (epoch_us(taken_at) - epoch_us(enqueued_at)) / 1e6 AS latency, taken_at = first AS was_first
FROM c JOIN i USING (seq) JOIN f USING (seq)
"""


def test_latency_by_consumer_counts_and_rank_bounds(spark, sf_mid):
    import math

    per_consumer = {}
    for consumer, latency, was_first in duck(CONSUMER_TAKES_SQL, sf_mid):
        per_consumer.setdefault(consumer, []).append((latency, was_first))
    got = Q.claim_latency_by_consumer(spark, sf_mid).collect()
    assert sorted(r.consumer for r in got) == sorted(per_consumer)
    for r in got:
        takes = per_consumer[r.consumer]
        values = sorted(v for v, _ in takes)
        assert r["items"] == len(values)
        assert r.first_takes == sum(1 for _, first in takes if first)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert any(abs(k - target) <= 0.01 * len(values) for k in ranks)


def test_pending_and_claims_against_sql(spark, sf_mid):
    want = duck(
        """WITH i AS (SELECT DISTINCT * FROM queue_items)
           SELECT queue_name, producer_id, count(*), count(*) FILTER (WHERE seq NOT IN (SELECT seq FROM queue_claims)),
                  min(seq) FILTER (WHERE seq NOT IN (SELECT seq FROM queue_claims)) FROM i GROUP BY ALL""",
        sf_mid,
    )
    assert rows_of(Q.pending_by_producer(spark, sf_mid)) == want
    orphans = duck("SELECT DISTINCT * FROM queue_claims WHERE seq NOT IN (SELECT seq FROM queue_items)", sf_mid)
    assert rows_of(Q.orphan_claims(spark, sf_mid)) == orphans
    doubles = duck(
        "SELECT seq, count(DISTINCT consumer), min(taken_at) FROM queue_claims GROUP BY seq HAVING count(DISTINCT consumer) > 1",
        sf_mid,
    )
    assert rows_of(Q.double_claims(spark, sf_mid)) == doubles


def test_overtakers_are_counted_across_ranges(spark):
    # Made-up rows: names in two groups, many equal times, some rows without a time.
    rows = [("a" if i % 4 else None, f"n{i:04d}", None if i % 9 == 0 else (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, name string, v long").withColumn("v", F.timestamp_seconds("v"))
    got = {r.name: r.overtaken_by for r in count_overtakers(df, "name", "v", by=["grp"], ranges=12).collect()}
    for grp, name, v in rows:
        assert got[name] == sum(g == grp and n > name and w is not None and (v is None or w < v) for g, n, w in rows)


def test_overtaken_items_by_hand(spark, scratch):
    # Made-up queue: 1 waits while 2 and 3 were taken, 2 was taken after 3, 4 has a claim without a time.
    spark.createDataFrame([(1, "q"), (2, "q"), (2, "q"), (3, "q"), (4, "q"), (5, "other")], "seq long, queue_name string").write.parquet(
        f"{scratch}/queue_items.parquet")
    claims = spark.createDataFrame([(2, "x", 20), (2, "y", 30), (3, "x", 10), (4, "x", None), (9, "x", 1)], "seq long, consumer string, t long")
    claims.select("seq", "consumer", F.timestamp_seconds("t").alias("taken_at")).write.parquet(f"{scratch}/queue_claims.parquet")
    found = Q.overtaken_items(spark, scratch).select("queue_name", "seq", F.unix_seconds("taken_at"), "overtaken_by")
    assert rows_of(found) == [("q", 1, None, 2), ("q", 2, 20, 1)]
