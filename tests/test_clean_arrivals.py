"""Clean arrival totals, the wide table's later loads and its current cells."""

from pyspark.sql import functions as F

from tally.plans import cells as C
from tally.plans import clean_arrivals as A
from tally.plans import wide as W
from tests.helpers import assert_same, rows_of

LINES = "line_id long, file_name string, line_no long, line string"

# Made-up lines: three spellings of one country, two of a month, and records that lack something.
ARRIVALS = [
    (1, "a.csv", 1, '"Asia","Óland ","x","Air",1999,"January",5'),
    (2, "a.csv", 2, '"Asia","óLAND","x","air ",1999,"jan",7'),
    (3, "a.csv", 3, '"Asia","Óland","x","AIR",1999,"JANUARY",-2'),
    (4, "b.csv", 1, '"Asia","Óland","x","By Rail",1999,"January",100'),
    (5, "b.csv", 2, '"Asia"," ","x","Air",1999,"January",100'),
    (6, "b.csv", 3, '"Asia","Óland","x","Air",1999,"Janu",100'),
    (7, "b.csv", 4, '"Asia","Óland","x","Air",1999,"May",NA'),
    (8, "c.csv", 1, ""),
    (9, "c.csv", 2, '"Asia","Peru","x","Sea",2001,"May",3000000000'),
]


def stored_lines(spark, folder):
    spark.createDataFrame(ARRIVALS, LINES).write.parquet(f"{folder}/arrival_lines.parquet")


def test_clean_arrivals_by_hand(spark, scratch):
    stored_lines(spark, scratch)
    found = A.clean_arrivals(spark, scratch, f"{scratch}/clean")
    assert rows_of(found) == [("Peru", 2001, 5, "Sea", 1, 3000000000), ("Óland", 1999, 1, "Air", 3, 10)]
    reasons = spark.read.parquet(f"{scratch}/clean/quarantine").select("line_id", "reason")
    assert rows_of(reasons) == [(4, "wayin"), (5, "country"), (6, "month"), (7, "count")]


def test_clean_arrivals_match_reference_sql(spark, sf_mid):
    assert_same(A.clean_arrivals(spark, sf_mid), A.CLEAN_ARRIVALS_SQL, sf_mid)


def test_current_cells_match_reference_sql(spark, sf_mid):
    assert_same(C.arrival_cells_current(spark, sf_mid), C.ARRIVAL_CELLS_CURRENT_SQL, sf_mid)


def test_wide_table_takes_new_files_only(spark, scratch):
    lines, root = spark.createDataFrame(ARRIVALS, LINES), f"{scratch}/wide"
    assert W.extend_wide_table(lines.where("file_name = 'a.csv'"), root, width=3) == 3
    before = rows_of(W.extended_table(spark, root))
    # A run that failed left a folder without a success marker.
    lines.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=2")
    assert W.extend_wide_table(lines, root, width=3) == 5
    assert W.extend_wide_table(lines, root, width=3) == 0
    table = W.extended_table(spark, root)
    assert rows_of(table.where("row_key <= 'row_003'")) == before
    assert [r[0] for r in table.select("row_key").orderBy("row_key").collect()] == [f"row_{n:03d}" for n in range(1, 9)]
    assert table.where("row_key = 'row_008'").select(F.col("origin.country")).first()[0] == "Peru"
