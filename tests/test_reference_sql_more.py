"""Further batch reports against their DuckDB reference SQL on the sf0.01 tables."""

import pytest

from tally.plans import arrivals as A
from tally.plans import barrier as B
from tally.plans import cells as C
from tally.plans import plays as P
from tally.plans import queues as Q
from tests.helpers import assert_same

CASES = [
    (A.split_arrivals_unquoted, A.SPLIT_ARRIVALS_UNQUOTED_SQL),
    (A.arrival_count_policies, A.ARRIVAL_COUNT_POLICIES_SQL),
    (A.duplicate_arrival_lines, A.DUPLICATE_ARRIVAL_LINES_SQL),
    (A.arrival_file_summary, A.ARRIVAL_FILE_SUMMARY_SQL),
    (A.arrivals_report, A.ARRIVALS_REPORT_SQL),
    (A.arrivals_top_countries, A.ARRIVALS_TOP_COUNTRIES_SQL),
    (A.arrivals_by_continent, A.ARRIVALS_BY_CONTINENT_SQL),
    (A.arrivals_by_country_year, A.ARRIVALS_BY_COUNTRY_YEAR_SQL),
    (A.arrivals_bag_by_country, A.ARRIVALS_BAG_BY_COUNTRY_SQL),
    (A.arrivals_yearly_by_mode, A.ARRIVALS_YEARLY_BY_MODE_SQL),
    (P.parse_play_lines, P.PARSE_PLAY_LINES_SQL),
    (P.song_title_conflicts, P.SONG_TITLE_CONFLICTS_SQL),
    (P.artist_name_conflicts, P.ARTIST_NAME_CONFLICTS_SQL),
    (P.song_counts_per_file, P.SONG_COUNTS_PER_FILE_SQL),
    (P.artist_play_counts, P.ARTIST_PLAY_COUNTS_SQL),
    (P.top_songs_overall, P.TOP_SONGS_OVERALL_SQL),
    (P.plays_by_platform, P.PLAYS_BY_PLATFORM_SQL),
    (B.barrier_wait_times, B.BARRIER_WAIT_TIMES_SQL),
    (Q.pending_by_producer, Q.PENDING_BY_PRODUCER_SQL),
    (Q.double_claims, Q.DOUBLE_CLAIMS_SQL),
    (Q.orphan_claims, Q.ORPHAN_CLAIMS_SQL),
    (Q.feed_completeness, Q.FEED_COMPLETENESS_SQL),
    (Q.claims_per_consumer, Q.CLAIMS_PER_CONSUMER_SQL),
    (C.wide_rows_from_cells, C.WIDE_ROWS_FROM_CELLS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=lambda v: getattr(v, "__name__", "sql"))
def test_against_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sql, sf_mid)
