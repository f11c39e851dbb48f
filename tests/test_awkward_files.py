"""Files with long quoted fields, unusual names, old time stamps and characters that look like line ends."""

import os

from pyspark.sql import functions as F

from tally.functions.fields import csv_fields
from tally.plans.staging import stage_round_trip


def write(path, text, stamp=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    if stamp:
        os.utime(path, (stamp, stamp))


def test_a_field_may_hold_very_many_doubled_quotes(spark):
    line = 'a,"' + '""' * 200_000 + '",b'
    fields = spark.range(1).select(csv_fields(F.lit(line)).alias("f")).first()["f"]
    assert fields == ["a", '"' * 200_000, "b"]


def test_staging_keeps_characters_whose_bytes_look_like_a_line_end(spark, scratch):
    # Made-up lines: U+4E00 ends in byte 00 and U+0A05 begins with byte 0A.
    lines = [(1, "f", 1, "一ਅ"), (2, "f", 2, ""), (3, "f", 3, 'a "b",\\c\r'), (4, "f", 4, "ਊ\u000a x")]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(
        f"{scratch}/arrival_lines.parquet")
    assert sorted(map(tuple, stage_round_trip(spark, scratch).collect())) == lines
