"""Arrival records loaded into a keyed table with two column families.

Rows are the non-blank arrival lines in line_id order, keyed `row_<n>` with
n = 1, 2, ... without gaps; values are the parsed field texts, before any
number conversion. The `origin` family holds continent and country, `entry`
holds state, wayin, year, month and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.fields import strip_one_cr
from tally.operators.numbering import number_rows
from tally.plans.arrivals import arrival_lines, arrival_records, non_blank
from tally.session import run_dir
from tally.sinks.tables import committed_versions, read_folders, replace_table, versions
from tally.sources.files import read_text_files, relative_name

# Column families and their qualifiers, in stored order.
FAMILIES = {
    "origin": ["continent", "country"],
    "entry": ["state", "wayin", "year", "month", "count"],
}


def flat_rows(lines: DataFrame, after: int = 0, width: int = 0) -> DataFrame:
    """row_key plus the seven field texts of every loaded line.

    Rows are numbered on from `after`; numbers of fewer than `width` digits get leading zeros.
    """
    recs = arrival_records(lines).select(
        "line_id", "continent", "country", "state", "wayin",
        F.col("year_text").alias("year"), "month", F.col("count_text").alias("count"),
    )
    numbered = number_rows(recs, "line_id", name="_n")
    number = F.format_string(f"%0{width}d" if width else "%d", F.col("_n") + after)
    return numbered.select(F.concat(F.lit("row_"), number).alias("row_key"), *sum(FAMILIES.values(), []))


def nest_families(flat: DataFrame) -> DataFrame:
    return flat.select("row_key", *[F.struct(*cols).alias(fam) for fam, cols in FAMILIES.items()])


def to_cells(flat: DataFrame) -> DataFrame:
    """Seven (row_key, family, qualifier, value) cells per row; null values kept."""
    cells = [
        F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), F.col(q).alias("value"))
        for fam, cols in FAMILIES.items()
        for q in cols
    ]
    return flat.select("row_key", F.inline(F.array(*cells)))


def load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest_families(flat_rows(arrival_lines(spark, data_dir)))


def store_wide_table(spark: SparkSession, data_dir: str, name: str = "arrivals_wide",
                     location: str | None = None, codec: str = "none") -> int:
    """Drop table `name`, store the loaded rows as it and return how many rows it holds."""
    location = location or run_dir(spark, "wide-table")
    return replace_table(load_rows(spark, data_dir), name, location, codec, sort_key="row_key")


def load_wide_table(spark: SparkSession, data_dir: str, name: str = "arrivals_wide",
                    location: str | None = None, codec: str = "none") -> DataFrame:
    """Replace table `name` with the loaded rows and return the stored table."""
    store_wide_table(spark, data_dir, name, location, codec)
    return spark.table(name)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, rows) of every file in the table below `root`."""
    return read_folders(spark, [f"{root}/files={number}" for number in committed_versions(spark, root)], "file_name string, rows long")


def new_file_lines(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The lines of those files below `folder` that the table below `root` lacks; no other file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    names = files.select(relative_name(F.col("_metadata.file_path"), folder).alias("file_name"))
    new = names.join(loaded_files(spark, root), "file_name", "left_anti").collect()
    return read_text_files(spark, folder, only=[r.file_name for r in new])


def extend_wide_table(lines: DataFrame, root: str, width: int = 0) -> int:
    """Add the lines of files that the table below `root` lacks, numbered on from its last row; returns rows added.

    Every run writes one folder of rows and, before it, a list of its files, so
    that a later run needs the lists only. A run that failed has no success
    marker on its rows, so the next one loads its files. One run at a time may
    add to a table.
    """
    spark = lines.sparkSession
    loaded = loaded_files(spark, root)
    lines = lines.join(loaded.select("file_name"), "file_name", "left_anti")
    if lines.isEmpty():
        return 0
    number = versions(spark, root)[1] + 1
    files = lines.groupBy("file_name").agg(F.count_if(strip_one_cr(F.col("line")) != "").alias("rows"))
    files.write.mode("overwrite").parquet(f"{root}/files={number}")
    before = loaded.agg(F.sum("rows")).first()[0] or 0
    nest_families(flat_rows(lines, before, width)).write.parquet(f"{root}/version={number}")
    return spark.read.parquet(f"{root}/files={number}").agg(F.sum("rows")).first()[0]


def extended_table(spark: SparkSession, root: str) -> DataFrame:
    """All rows that `extend_wide_table` stored below `root`."""
    families = [f"{family} struct<{', '.join(f'{c}: string' for c in cols)}>" for family, cols in FAMILIES.items()]
    return read_folders(spark, committed_versions(spark, root).values(), ", ".join(["row_key string", *families]))


def load_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many rows the wide load stores (non-blank lines, N and not N + 1)."""
    return non_blank(arrival_lines(spark, data_dir)).agg(F.count(F.lit(1)).alias("loaded_rows"))


def arrival_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_cells(flat_rows(arrival_lines(spark, data_dir)))


def encode_cells(cells: DataFrame) -> DataFrame:
    return cells.select(*[F.encode(F.col(c), "UTF-8").alias(c) for c in ("row_key", "family", "qualifier", "value")])


def encode_arrival_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_cells(arrival_cells(spark, data_dir))


# Reference SQL (DuckDB dialect), families flattened, over arrival records.
def wide_rows_sql(records_sql: str) -> str:
    return f"""
WITH r AS ({records_sql})
SELECT 'row_' || row_number() OVER (ORDER BY line_id) AS row_key, continent, country, state, wayin,
       year_text AS year, month, count_text AS count
FROM r
"""


def load_wide_table_sql(records_sql: str) -> str:
    """Reference SQL (DuckDB dialect) for the stored table, families as structs."""
    return f"""
WITH w AS ({wide_rows_sql(records_sql)})
SELECT row_key, struct_pack(continent := continent, country := country) AS origin,
       struct_pack(state := state, wayin := wayin, year := year, month := month, count := count) AS entry
FROM w
"""


def load_count_sql(records_sql: str) -> str:
    return f"SELECT count(*) AS loaded_rows FROM ({records_sql})"


def arrival_cells_sql(records_sql: str) -> str:
    """Reference SQL (DuckDB dialect) for the seven text cells of every loaded row."""
    return f"""
WITH w AS ({wide_rows_sql(records_sql)})
SELECT row_key, 'origin' AS family, 'continent' AS qualifier, continent AS value FROM w
UNION ALL SELECT row_key, 'origin', 'country', country FROM w
UNION ALL SELECT row_key, 'entry', 'state', state FROM w
UNION ALL SELECT row_key, 'entry', 'wayin', wayin FROM w
UNION ALL SELECT row_key, 'entry', 'year', year FROM w
UNION ALL SELECT row_key, 'entry', 'month', month FROM w
UNION ALL SELECT row_key, 'entry', 'count', count FROM w
"""


def encode_arrival_cells_sql(records_sql: str) -> str:
    return f"""
SELECT encode(row_key) AS row_key, encode(family) AS family, encode(qualifier) AS qualifier,
       encode(value) AS value
FROM ({arrival_cells_sql(records_sql)})
"""
