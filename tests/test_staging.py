"""Dataset copies and encoded text: every row comes back exactly."""

import glob
import os

import pytest

from tally.plans import staging as S
from tally.sinks.encoded import read_encoded_lines, write_encoded_lines
from tally.sources.tables import read_table


def test_round_trip_keeps_every_row(spark, sf_small, scratch):
    out = S.stage_round_trip(spark, sf_small, staging=f"file://{scratch}/stage", output=f"file://{scratch}/out")
    assert S.same_rows(read_table(spark, sf_small, "arrival_lines"), out)
    assert os.path.isdir(f"{scratch}/stage/imported")


def test_round_trip_looks_up_the_schema_once(spark, scratch):
    # Made-up lines, with a missing value in every column but the first and a row that comes twice.
    rows = [(1, "f", 1, "a"), (1, "f", 1, "a"), (2, None, None, None), (3, "f", 2, "")]
    for name, some in (("lines", rows), ("empty", [])):
        spark.createDataFrame(some, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/{name}/arrival_lines.parquet")
        spark.sparkContext.setJobGroup(f"{scratch}/{name}", "round trip")
        out = S.stage_round_trip(spark, f"{scratch}/{name}")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}/{name}")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        # The source's schema, the staged copy, an emptied folder, its text and the export.
        assert len(jobs) == 5
        assert sorted(map(tuple, out.collect()), key=str) == sorted(some, key=str)
        assert out.schema.simpleString() == "struct<line_id:bigint,file_name:string,line_no:bigint,line:string>"


def test_import_fails_when_target_exists(spark, sf_small, scratch):
    S.import_dataset(spark, sf_small, target=f"{scratch}/imp")
    with pytest.raises(Exception):
        S.import_dataset(spark, sf_small, target=f"{scratch}/imp")
    again = S.import_dataset(spark, sf_small, target=f"{scratch}/imp", overwrite=True)
    assert S.same_rows(read_table(spark, sf_small, "play_lines"), again)


def test_export_leaves_source_and_matches(spark, sf_small, scratch):
    before = read_table(spark, sf_small, "cell_puts").count()
    out = S.export_dataset(spark, sf_small, target=f"{scratch}/exp")
    assert out.count() == before == read_table(spark, sf_small, "cell_puts").count()


def test_encoded_lines_are_two_bytes_per_character(spark, scratch):
    # Made-up lines: empty, non-ASCII, quotes and commas, a trailing CR, a long one.
    lines = ["", "plain", "Cörn, é", '"quoted",x', "ends in cr\r", "x" * 5000, ""]
    df = spark.createDataFrame([(t,) for t in lines], "line string").repartition(3)
    target = f"{scratch}/enc"
    assert write_encoded_lines(df, "line", target) == len(lines)
    raw = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{target}/lines-*.txt")))
    assert not raw.startswith(b"\xfe\xff")
    assert len(raw) == 2 * sum(len(t) + 1 for t in lines)
    back = sorted(r.line for r in read_encoded_lines(spark, target).collect())
    assert back == sorted(lines)
    write_encoded_lines(df.limit(2), "line", target)
    assert read_encoded_lines(spark, target).count() == 2


def test_each_encoded_file_is_decoded_once(spark, scratch):
    # Made-up lines: a missing one comes back empty.
    df = spark.createDataFrame([("é",), (None,), ("",), ("é",)], "line string")
    write_encoded_lines(df, "line", f"{scratch}/enc")
    back = read_encoded_lines(spark, f"{scratch}/enc")
    assert back._jdf.queryExecution().executedPlan().toString().count("decode(content") == 1
    assert sorted(r.line for r in back.collect()) == ["", "", "é", "é"]
    write_encoded_lines(df.limit(0), "line", f"{scratch}/enc")
    assert read_encoded_lines(spark, f"{scratch}/enc").collect() == []


def test_write_encoded_query(spark, sf_small, scratch):
    out = S.write_encoded(spark, sf_small, target=f"{scratch}/plays")
    assert S.same_rows(read_table(spark, sf_small, "play_lines").select("line"), out)
