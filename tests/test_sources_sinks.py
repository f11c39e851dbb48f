"""Generic readers and writers on small made-up folders."""

import os

from pyspark.sql import functions as F

from tally.sinks.tables import append_rows, replace_table
from tally.sinks.text import delimited_lines, key_value_lines


def make_folder(root):
    os.makedirs(f"{root}/in/deep", exist_ok=True)
    # Made-up delimited rows: a quoted comma, a bad number, a short row, a CRLF line, a blank line.
    with open(f"{root}/in/a.csv", "w", newline="") as f:
        f.write('"x, y",1,z\n"q",NA\n\n"r", 7 ,s\r\n')
    with open(f"{root}/in/deep/b.csv", "w", newline="") as f:
        f.write("p,2,t")


def test_text_lines_write_nulls_as_empty(spark):
    df = spark.createDataFrame([("a", 1, 2), (None, None, 3)], "k string, x long, y long")
    assert [r.value for r in key_value_lines(df, "k", ["x", "y"]).collect()] == ["a\t1 2", "\t 3"]
    assert [r.value for r in delimited_lines(df, ",").collect()] == ["a,1,2", ",,3"]


def test_replace_then_append(spark, scratch):
    df = spark.createDataFrame([(f"row_{i}", i) for i in range(1, 6)], "row_key string, v long")
    assert replace_table(df, "sink_test", f"{scratch}/t", sort_key="row_key") == 5
    assert append_rows(df.where(F.col("v") > 3), "sink_test", sort_key="row_key") == 2
    assert spark.table("sink_test").count() == 7
    assert replace_table(df, "sink_test", f"{scratch}/t") == 5
    assert spark.table("sink_test").count() == 5
