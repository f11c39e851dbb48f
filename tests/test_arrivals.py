"""Arrival reports against DuckDB reference SQL and against small made-up files."""

import pytest

from tally.plans import arrivals as A
from tests.helpers import assert_same, rows_of


@pytest.mark.parametrize(
    "query, sql",
    [
        (A.parse_arrival_lines, A.PARSE_ARRIVAL_LINES_SQL),
        (A.quarantine_arrival_lines, A.QUARANTINE_ARRIVAL_LINES_SQL),
        (A.arrivals_by_mode, A.ARRIVALS_BY_MODE_SQL),
        (A.arrivals_ranking, A.ARRIVALS_RANKING_SQL),
        (A.arrivals_top_states_per_country, A.ARRIVALS_TOP_STATES_PER_COUNTRY_SQL),
        (A.unmatched_modes, A.UNMATCHED_MODES_SQL),
    ],
)
def test_against_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sql, sf_mid)


def test_quarantine_and_records_partition_the_lines(spark, sf_small):
    recs = A.records(spark, sf_small)
    bad = A.quarantine_arrival_lines(spark, sf_small)
    good = A.good_records(recs)
    assert good.count() + bad.count() == recs.count()
    assert good.join(bad, "line_id").count() == 0


def test_ranking_order_and_ties(spark, sf_small):
    rows = A.arrivals_ranking(spark, sf_small).collect()
    keys = [((r.total is None), -(r.total or 0), (r.country is None), (r.country or "").encode()) for r in rows]
    assert keys == sorted(keys)


def test_by_mode_sorted_by_country_bytes(spark, sf_small):
    rows = A.arrivals_by_mode(spark, sf_small).collect()
    names = [r.country for r in rows]
    present = [n for n in names if n is not None]
    assert present == sorted(present, key=lambda s: s.encode())
    assert None not in names[: len(present)]


def test_top_countries_is_head_of_ranking(spark, sf_small):
    top = A.arrivals_top_countries(spark, sf_small).collect()
    ranking = A.arrivals_ranking(spark, sf_small).collect()[:10]
    assert [(r.country, r.total) for r in top] == [(r.country, r.total) for r in ranking]
    assert [r.pos for r in top] == list(range(1, len(top) + 1))


def test_report_fails_on_bad_counts(spark, sf_small):
    assert A.arrivals_report(spark, sf_small).count() == 0


def test_dirty_fixture_totals(spark):
    # Made-up arrival lines covering bad numbers, quoted commas, non-ASCII keys,
    # short rows and totals beyond 32 bits.
    text = [
        '"North","Avalon","S1","Air",2001,"May",10',
        '"North","Avalon","S2","Air",2002,"May",5',
        '"North","Avalon","S1","Land",2001,"June",7',
        '"North","Avalon","S1","Sea",2001,"June",NA',
        '"South","Brill, East","S1","River",2001,"May",22',
        '"South","Cörn","S3","By Rail",2001,"May",4',
        '"South","Dunmar","S3","Sea",2001,"May",',
        '"South","Dunmar","S3","Air"',
        '"West","Eld","S2","Sea",2001,"May",2000000000',
        '"West","Eld","S2","Sea",2002,"May",2000000000\r',
        "",
    ]
    lines = spark.createDataFrame(
        [(i, "f.csv", i + 1, t) for i, t in enumerate(text)], "line_id long, file_name string, line_no long, line string"
    )
    recs = A.arrival_records(lines)
    modes = {r.country: (r.land, r.sea, r.air, r.river) for r in A.by_mode(recs).collect()}
    assert modes == {
        "Avalon": (7, 0, 15, 0),
        "Brill, East": (0, 0, 0, 22),
        "Cörn": (0, 0, 0, 0),
        "Dunmar": (0, 0, 0, 0),
        "Eld": (0, 4000000000, 0, 0),
    }
    ranking = [(r.country, r.total) for r in A.country_totals(recs).orderBy(*A.ranking_order()).collect()]
    assert ranking == [("Eld", 4000000000), ("Avalon", 22), ("Brill, East", 22), ("Cörn", 4), ("Dunmar", None)]
    assert A.first_invalid_count(recs) is not None
    reasons = dict(rows_of(A.quarantine(recs).select("line_no", "reason")))
    assert reasons == {4: "count", 6: "wayin", 7: "count", 8: "fields"}


@pytest.mark.parametrize(
    "query, sql",
    [
        (A.country_name_variants, A.COUNTRY_NAME_VARIANTS_SQL),
        (A.mode_label_variants, A.MODE_LABEL_VARIANTS_SQL),
        (A.arrivals_by_month, A.ARRIVALS_BY_MONTH_SQL),
        (A.arrivals_month_over_month, A.ARRIVALS_MONTH_OVER_MONTH_SQL),
    ],
)
def test_quality_reports_against_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sql, sf_mid)


def test_month_numbers(spark):
    from pyspark.sql import functions as F

    texts = ["January", "jan", " MAY ", "Sept", "Sep", "december", "Decembre", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r[0] for r in df.select(A.month_number(F.col("m"))).collect()]
    assert got == [1, 1, 5, None, 9, 12, None, None, None]


def test_month_over_month_steps(spark):
    # Made-up monthly records: a skipped month, a month with only a bad count,
    # an unreadable month name, an unreadable year and a null country.
    rows = [
        ("Avalon", 2020, "Jan", 10),
        ("Avalon", 2020, "jan", 5),
        ("Avalon", 2020, "March", 20),
        ("Avalon", 2020, "Apr", None),
        ("Avalon", 2021, "January", 1),
        ("Avalon", 2021, "Smarch", 7),
        ("Avalon", None, "May", 9),
        (None, 2020, "Feb", 3),
        (None, 2020, " FEB ", 4),
    ]
    recs = spark.createDataFrame(rows, "country string, year int, month string, count bigint")
    got = sorted(A.month_over_month(recs).collect(), key=lambda r: (r.country or "", r.year, r.month_no))
    assert [tuple(r) for r in got] == [
        (None, 2020, 2, 2, 7, None, None, None),
        ("Avalon", 2020, 1, 2, 15, None, None, None),
        ("Avalon", 2020, 3, 1, 20, 15, 5, 2),
        ("Avalon", 2020, 4, 1, None, 20, None, 1),
        ("Avalon", 2021, 1, 1, 1, None, None, 9),
    ]
