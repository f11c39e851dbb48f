"""Every batch report on tables with nulls, repeated rows and repeated keys: it runs,
and the columns that identify a row are unique."""

import os

import pytest
from pyspark.sql import functions as F

from tally.plans import arrivals as A
from tally.plans import barrier as B
from tally.plans import cells as C
from tally.plans import plays as P
from tally.plans import queues as Q
from tally.plans import wide as W
from tally.plans.catalog import song_catalog
from tally.plans.history import wide_row_history
from tally.plans.implausible import implausible_arrivals
from tally.plans.retention import listener_retention
from tally.streaming.overdue import overdue_items
from tests.conftest import data_root

KEYED = [
    (A.parse_arrival_lines, ["line_id"]), (A.quarantine_arrival_lines, ["line_id"]),
    (A.split_arrivals_unquoted, ["line_id"]), (A.arrival_count_policies, ["line_id"]),
    (A.duplicate_arrival_lines, ["line"]), (A.arrival_file_summary, ["file_name"]),
    (A.arrivals_by_mode, ["country"]), (A.arrivals_ranking, ["country"]), (A.arrivals_top_countries, ["pos"]),
    (A.arrivals_by_continent, ["continent"]), (A.arrivals_by_country_year, ["country", "year"]),
    (A.arrivals_top_states_per_country, ["country", "pos"]), (A.arrivals_bag_by_country, ["country"]),
    (A.unmatched_modes, ["wayin"]), (A.arrivals_yearly_by_mode, ["year"]),
    (A.country_name_variants, ["normalized"]), (A.mode_label_variants, ["wayin"]),
    (A.arrivals_by_month, ["year", "month_no"]), (A.arrivals_month_over_month, ["country", "year", "month_no"]),
    (P.parse_play_lines, ["line_id"]), (P.quarantine_play_lines, ["line_id"]), (P.song_title_conflicts, ["song_id"]),
    (P.artist_name_conflicts, ["artist_id"]), (P.late_play_files, ["file_name"]),
    (P.duplicate_play_files, ["file_name"]), (P.listeners_per_song, ["song_title", "artist_name"]),
    (P.approx_listeners_per_song, ["song_title", "artist_name"]), (P.approx_top_songs, ["pos"]),
    (P.play_file_summary, ["file_name"]), (P.song_counts_per_file, ["file_name", "song_title", "artist_name"]),
    (P.artist_play_counts, ["artist_name"]), (P.top_songs_overall, ["pos"]),
    (P.top_songs_per_hour, ["hour_start", "pos"]), (P.plays_by_platform, ["platform"]),
    (P.hot_songs_table, ["file_name", "pos"]),
    (B.complete_groups, ["round_id"]), (B.incomplete_rounds, ["round_id"]), (B.barrier_wait_times, ["round_id"]),
    (B.repeated_barrier_entries, ["round_id", "participant"]), (B.barrier_stragglers, ["round_id", "participant"]),
    (Q.merge_ordered, ["queue_name", "pos"]), (Q.next_pending, ["queue_name", "pos"]),
    (Q.pending_by_producer, ["queue_name", "producer_id"]), (Q.double_claims, ["seq"]),
    (Q.feed_gaps, ["producer_id", "gap_start"]), (Q.feed_completeness, ["producer_id"]),
    (Q.claim_latency_quantiles, ["queue_name"]), (Q.claims_per_consumer, ["consumer"]),
    (Q.claim_latency_by_consumer, ["consumer"]),
    (Q.queue_backlog_hourly, ["queue_name", "hour_start"]),
    (W.arrival_cells, ["row_key", "family", "qualifier"]), (W.encode_arrival_cells, ["row_key", "family", "qualifier"]),
    (C.wide_rows_from_cells, ["table_name", "row_key"]), (C.unknown_qualifiers, ["table_name", "family", "qualifier"]),
    (C.cell_write_conflicts, ["table_name", "row_key", "family", "qualifier"]),
    (implausible_arrivals, ["line_id"]), (listener_retention, ["first_day", "day"]), (song_catalog, ["artist_id", "song_title"]),
    (wide_row_history, ["table_name", "row_key", "valid_from"]), (overdue_items, ["seq"]),
]


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("query, keys", KEYED, ids=lambda v: getattr(v, "__name__", "-"))
def test_keys_are_unique_on_odd_tables(spark, odd_dir, query, keys):
    df = query(spark, odd_dir)
    total = df.count()
    distinct = df.select(*[F.col(k) for k in keys]).distinct().count()
    assert total == distinct


def test_merge_positions_are_gapless_on_odd_tables(spark, odd_dir):
    per_queue = Q.merge_ordered(spark, odd_dir).groupBy("queue_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("pos").alias("top"), F.min("pos").alias("low")
    )
    assert per_queue.where((F.col("n") != F.col("top")) | (F.col("low") != 1)).count() == 0
