"""Physical plans: built-in operators only, pruned scans, map-side combining, partial top-k."""

import contextlib
import io
import re

import pytest

from tally.plans import arrivals as A
from tally.plans import barrier as B
from tally.plans import cells as C
from tally.plans import plays as P
from tally.plans import queues as Q
from tally.plans import wide as W

BATCH_QUERIES = [
    A.parse_arrival_lines, A.quarantine_arrival_lines, A.split_arrivals_unquoted, A.arrival_count_policies,
    A.duplicate_arrival_lines, A.arrival_file_summary, A.arrivals_by_mode, A.arrivals_ranking,
    A.arrivals_top_countries, A.arrivals_by_continent, A.arrivals_by_country_year,
    A.arrivals_top_states_per_country, A.arrivals_bag_by_country, A.unmatched_modes, A.arrivals_yearly_by_mode,
    P.parse_play_lines, P.quarantine_play_lines, P.song_title_conflicts, P.artist_name_conflicts,
    P.duplicate_play_files, P.listeners_per_song, P.approx_listeners_per_song, P.play_file_summary,
    P.song_counts_per_file, P.artist_play_counts, P.top_songs_overall, P.top_songs_per_hour, P.plays_by_platform,
    B.complete_groups, B.incomplete_rounds, B.barrier_wait_times, B.repeated_barrier_entries, B.barrier_stragglers,
    Q.merge_ordered, Q.next_pending, Q.pending_by_producer, Q.double_claims, Q.orphan_claims, Q.feed_gaps,
    Q.feed_completeness, Q.claim_latency_quantiles, Q.claims_per_consumer, Q.queue_backlog_hourly,
    W.load_count, W.arrival_cells, W.encode_arrival_cells,
    C.wide_rows_from_cells, C.unknown_qualifiers, C.cell_write_conflicts,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_rows_and_no_pair_joins(spark, sf_small, query):
    plan = plan_of(query(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize(
    "query, columns",
    [
        (A.arrivals_by_mode, "struct<line:string>"),
        (A.arrivals_ranking, "struct<line:string>"),
        (P.top_songs_overall, "struct<line:string>"),
        (P.top_songs_per_hour, "struct<landed_at:timestamp,line:string>"),
        (Q.feed_completeness, "struct<producer_id:bigint,producer_seq:bigint>"),
    ],
)
def test_scans_read_only_needed_columns(spark, sf_small, query, columns):
    assert set(re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_of(query(spark, sf_small)))) == {columns}


def test_totals_combine_map_side(spark, sf_small):
    plan = plan_of(A.arrivals_by_mode(spark, sf_small))
    assert "partial_sum" in plan


def test_top_k_is_partial(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_of(P.top_songs_overall(spark, sf_small))
    assert "WindowGroupLimit" in plan_of(Q.next_pending(spark, sf_small))
    assert "WindowGroupLimit" in plan_of(P.top_songs_per_hour(spark, sf_small))
