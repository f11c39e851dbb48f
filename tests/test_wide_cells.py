"""Wide-table load and cell-state merge against DuckDB and against replays."""

import pytest
from pyspark.sql import functions as F

from tally.plans import arrivals as A
from tally.plans import cells as C
from tally.plans import wide as W
from tests.helpers import assert_same, rows_of


def test_load_replaces_and_numbers_without_gaps(spark, sf_small, scratch):
    first = W.load_wide_table(spark, sf_small, name="wide_test", location=f"{scratch}/t")
    n = W.load_count(spark, sf_small).first().loaded_rows
    assert first.count() == n
    assert W.store_wide_table(spark, sf_small, name="wide_test", location=f"{scratch}/t") == n
    again = spark.table("wide_test")
    assert again.count() == n
    flat = again.select("row_key", "origin.*", "entry.*")
    assert_same(flat, W.wide_rows_sql(A.ARRIVAL_RECORDS_SQL), sf_small)


def test_cells_are_seven_per_row_and_encode_back(spark, sf_small):
    cells = W.arrival_cells(spark, sf_small)
    n = W.load_count(spark, sf_small).first().loaded_rows
    assert cells.count() == 7 * n
    decoded = W.encode_arrival_cells(spark, sf_small).select(*[F.decode(c, "UTF-8").alias(c) for c in ("row_key", "family", "qualifier", "value")])
    assert rows_of(decoded) == rows_of(cells)


@pytest.mark.parametrize(
    "query, sql",
    [
        (C.apply_cell_puts, C.APPLY_CELL_PUTS_SQL),
        (C.cell_write_conflicts, C.CELL_WRITE_CONFLICTS_SQL),
        (C.unknown_qualifiers, C.UNKNOWN_QUALIFIERS_SQL),
    ],
)
def test_against_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sql, sf_mid)


def test_upsert_in_batches_and_replayed(spark, sf_mid, scratch):
    all_puts = C.puts(spark, sf_mid)
    root = f"{scratch}/state"
    # Newest-arriving writes first, then the rest, then everything once more.
    cut = all_puts.approxQuantile("put_id", [0.5], 0.0)[0]
    C.upsert_cells(spark, root, all_puts.where(F.col("put_id") > cut))
    C.upsert_cells(spark, root, all_puts.where(F.col("put_id") <= cut))
    C.upsert_cells(spark, root, all_puts)
    assert_same(C.current_cells(spark, root), C.APPLY_CELL_PUTS_SQL, sf_mid)


def test_wide_rows_from_cells_match_live_cells(spark, sf_mid):
    rows = C.wide_rows_from_cells(spark, sf_mid).select("table_name", "row_key", "origin.*", "entry.*")
    sql = f"""WITH c AS ({C.APPLY_CELL_PUTS_SQL})
      SELECT table_name, row_key,
        max(CASE WHEN family='origin' AND qualifier='continent' THEN decode(value) END),
        max(CASE WHEN family='origin' AND qualifier='country' THEN decode(value) END),
        max(CASE WHEN family='entry' AND qualifier='state' THEN decode(value) END),
        max(CASE WHEN family='entry' AND qualifier='wayin' THEN decode(value) END),
        max(CASE WHEN family='entry' AND qualifier='year' THEN decode(value) END),
        max(CASE WHEN family='entry' AND qualifier='month' THEN decode(value) END),
        max(CASE WHEN family='entry' AND qualifier='count' THEN decode(value) END)
      FROM c WHERE (family='origin' AND qualifier IN ('continent','country'))
                OR (family='entry' AND qualifier IN ('state','wayin','year','month','count'))
      GROUP BY table_name, row_key"""
    assert_same(rows, sql, sf_mid)


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    import datetime as dt
    import os

    schema = "put_id bigint, table_name string, row_key string, family string, qualifier string, value binary, written_at timestamp"
    t0 = dt.datetime(2020, 1, 1)
    # Made-up writes: forty cells, then a second batch that rewrites one cell,
    # deletes another and loses a late write with an older time to a third.
    first = [(i, "t", f"r{i}", "entry", "count", str(i).encode(), t0) for i in range(40)]
    later = t0 + dt.timedelta(hours=1)
    second = [
        (100, "t", "r1", "entry", "count", b"one", later),
        (101, "t", "r2", "entry", "count", None, later),
        (102, "t", "r3", "entry", "count", b"stale", t0 - dt.timedelta(hours=1)),
    ]
    root = f"{scratch}/state"
    v1 = C.upsert_cells(spark, root, spark.createDataFrame(first, schema), buckets=8)
    second_df = spark.createDataFrame(second, schema)
    v2 = C.upsert_cells(spark, root, second_df, buckets=32)
    assert (v1, v2) == (1, 2)
    touched = {r[0] for r in second_df.select(C.cell_bucket(8)).distinct().collect()}
    written = {int(n.split("=")[1]) for n in os.listdir(f"{root}/version=2") if n.startswith("bucket=")}
    assert written == touched and len(written) < 8
    got = {r.row_key: r.value for r in C.current_cells(spark, root).collect()}
    want = {f"r{i}": str(i).encode() for i in range(40) if i != 2}
    want["r1"] = b"one"
    assert {k: bytes(v) for k, v in got.items()} == want
    assert C.upsert_cells(spark, root, second_df.limit(0)) == 2


def test_current_cells_group_writes_only(spark, scratch):
    # Made-up arrivals and cell writes: a new value, a delete, an undeclared qualifier, a new row and another table.
    lines = [(1, "f", 1, '"N","Avalon","S1","Air",2001,"May",10'), (2, "f", 2, '"W","Eld",,"Sea",2002,"June",3')]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string").write.parquet(f"{scratch}/arrival_lines.parquet")
    writes = [(1, "arrivals", "row_1", "origin", "country", "Old", 2), (2, "arrivals", "row_1", "origin", "country", "New", 2),
              (3, "arrivals", "row_1", "entry", "state", "Gone", 1), (4, "arrivals", "row_1", "entry", "state", None, 5),
              (5, "arrivals", "row_2", "entry", "note", "", 1), (6, "arrivals", "row_9", "entry", "count", "7", 1),
              (7, "other", "row_2", "origin", "country", "No", 9), (8, "arrivals", "row_2", "entry", "country", "Odd", 1)]
    spark.createDataFrame(writes, "put_id long, table_name string, row_key string, family string, qualifier string, value string, at long").select(
        "put_id", *C.CELL, F.encode("value", "UTF-8").alias("value"), F.timestamp_seconds("at").alias("written_at")).write.parquet(f"{scratch}/cell_puts.parquet")
    current = C.arrival_cells_current(spark, scratch)
    found = {(r.row_key, r.family, r.qualifier): (bytes(r.value).decode(), r.put_id) for r in current.collect()}
    assert found == {
        ("row_1", "origin", "continent"): ("N", None), ("row_1", "origin", "country"): ("New", 2), ("row_1", "entry", "wayin"): ("Air", None),
        ("row_1", "entry", "year"): ("2001", None), ("row_1", "entry", "month"): ("May", None), ("row_1", "entry", "count"): ("10", None),
        ("row_2", "origin", "continent"): ("W", None), ("row_2", "origin", "country"): ("Eld", None), ("row_2", "entry", "wayin"): ("Sea", None),
        ("row_2", "entry", "year"): ("2002", None), ("row_2", "entry", "month"): ("June", None), ("row_2", "entry", "count"): ("3", None),
        ("row_2", "entry", "note"): ("", 5), ("row_9", "entry", "count"): ("7", 6), ("row_2", "entry", "country"): ("Odd", 8)}
    assert "Aggregate" not in current._jdf.queryExecution().optimizedPlan().toString().partition("Union")[0]
