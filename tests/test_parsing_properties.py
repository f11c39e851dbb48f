"""Property tests: the Spark line parsers agree with plain-Python parsers written from the rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tally.plans import arrivals as A
from tally.plans import plays as P

WHITE = " \t\n\x0b\f\r"


def csv_split(text):
    """Quote-aware split: a field opening with a quote runs to the next lone quote, keeps
    what follows it up to the next comma, and runs to the line end when never closed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, value, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    closed, j = True, j + 1
                    break
                value.append(text[j])
                j += 1
            if closed:
                k = text.find(",", j)
                end = n if k < 0 else k
                value.append(text[j:end])
                j = end
            fields.append("".join(value))
            i = j
        else:
            k = text.find(",", i)
            end = n if k < 0 else k
            fields.append(text[i:end])
            i = end
        if i < n and text[i] == ",":
            i += 1
            continue
        return fields


def to_int(text, bits, signed=True):
    if text is None:
        return None
    core = text.strip(WHITE)
    if not re.fullmatch(r"[+-]?[0-9]+" if signed else r"[0-9]+", core):
        return None
    value = int(core)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def field_getter(fields):
    def get(i):
        return fields[i] if i < len(fields) and fields[i] != "" else None

    return get


def expected_arrival(text):
    body = text[:-1] if text.endswith("\r") else text
    f = csv_split(body)
    get = field_getter(f)
    return (len(f), get(0), get(1), get(2), get(3), to_int(get(4), 32), get(5), to_int(get(6), 64))


piece = st.sampled_from(['"', '""', ",", " ", "a", "é", "Ø", "12", "-3", "+4", "NA", "2000000000", "99999999999999999999", "\r", "x y"])
line = st.lists(piece, min_size=1, max_size=14).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_arrival_parser_matches_rules(spark, lines):
    rows = [(i, "f", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {
        r.line_id: (r.n_fields, r.continent, r.country, r.state, r.wayin, r.year, r.month, r["count"])
        for r in A.arrival_records(df).collect()
    }
    want = {i: expected_arrival(t) for i, t in enumerate(lines) if (t[:-1] if t.endswith("\r") else t) != ""}
    assert got == want


def expected_play(text):
    f = text.split(",")
    get = field_getter(f)
    return (len(f), to_int(get(0), 64, False), to_int(get(1), 64, False), to_int(get(2), 64, False), get(3), get(4), get(5))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=60))
def test_play_parser_matches_rules(spark, lines):
    rows = [(i, "f", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {
        r.line_id: (r.n_fields, r.user_id, r.song_id, r.artist_id, r.song_title, r.artist_name, r.platform)
        for r in P.play_records(df).collect()
    }
    want = {i: expected_play(t) for i, t in enumerate(lines) if t != ""}
    assert got == want
