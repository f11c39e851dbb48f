"""Relations between reports on clean made-up input."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.plans import arrivals as A

country = st.sampled_from(["Avalon", "Brill, East", "Cörn", "Eld", "Dunmar"])
mode = st.sampled_from(list(A.MODES.values()))
count = st.integers(min_value=-5, max_value=3_000_000_000)
record = st.tuples(country, mode, st.integers(1989, 2015), count)


def as_line(country_name, wayin, year, n):
    return f'"Asia","{country_name}","S1","{wayin}",{year},"May",{n}'


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40))
def test_clean_input_rankings_agree_and_modes_add_up(spark, recs):
    # Made-up clean records: every count valid, every label one of the four.
    rows = [(i, "f.csv", i + 1, as_line(*r)) for i, r in enumerate(recs)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    parsed = A.arrival_records(lines)
    assert A.first_invalid_count(parsed) is None
    lenient = [tuple(r) for r in A.country_totals(parsed).orderBy(*A.ranking_order()).collect()]
    strict = [tuple(r) for r in A.strict_ranking(parsed).collect()]
    assert lenient == strict
    totals = dict(lenient)
    for r in A.by_mode(parsed).collect():
        assert r.land + r.sea + r.air + r.river == totals[r.country]
    expected = {}
    for c, _, _, n in recs:
        expected[c] = expected.get(c, 0) + n
    assert totals == expected
