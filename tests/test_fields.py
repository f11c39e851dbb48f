"""Field splitting and number policies on small made-up lines."""

from pyspark.sql import functions as F

from tally.functions.fields import comma_fields, csv_fields, int_or_fail, int_or_null, int_or_zero, strip_one_cr


def test_csv_fields_quote_rules(spark):
    lines = [
        ('"Dell, North","x"', ["Dell, North", "x"]),
        (',a', ["", "a"]),
        ('"abc""', ['abc"']),
        ('"12"x,5', ["12x", "5"]),
        ('a,', ["a", ""]),
        ('"a"",c', ['a",c']),
        ('"a""b",c', ['a"b', "c"]),
        ('x"y,"z', ['x"y', "z"]),
    ]
    df = spark.createDataFrame([(text,) for text, _ in lines], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    assert got == [want for _, want in lines]


def test_comma_fields_keep_quotes_and_trailing_empties(spark):
    df = spark.createDataFrame([('"a","b",',)], "line string")
    assert df.select(comma_fields(F.col("line"))).first()[0] == ['"a"', '"b"', ""]


def test_number_policies(spark):
    texts = [" 12 ", "+7", "-3", "12.0", '"12"', "NA", "", None, "99999999999999999999", "2000000000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        int_or_null(F.col("t")).alias("n"), int_or_zero(F.col("t")).alias("z"), int_or_null(F.col("t"), "int").alias("i")
    ).collect()
    assert [r.n for r in rows] == [12, 7, -3, None, None, None, None, None, None, 2000000000]
    assert [r.z for r in rows] == [12, 7, -3, 0, 0, 0, 0, 0, 0, 2000000000]
    assert rows[-1].i == 2000000000


def test_int_or_fail_raises(spark):
    df = spark.createDataFrame([("5",), ("NA",)], "t string")
    try:
        df.select(int_or_fail(F.col("t"), "count")).collect()
    except Exception as err:
        assert "invalid count" in str(err)
    else:
        raise AssertionError("expected a failure")


def test_strip_one_cr(spark):
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",), ("\r",)], "line string")
    assert [r[0] for r in df.select(strip_one_cr(F.col("line"))).collect()] == ["a\r", "b", "c", ""]


def test_utc_hour_ignores_session_time_zone(spark):
    import datetime as dt

    from tally.functions.time import utc_hour

    df = spark.createDataFrame([(1_700_001_234_567_890,)], "us long").select(F.timestamp_micros("us").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_micros(utc_hour("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = dt.datetime(2023, 11, 14, 22, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    assert got == expected
