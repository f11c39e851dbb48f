"""Cell writes to wide-column tables, merged into their current state.

A cell is (table_name, row_key, family, qualifier). Its winning write has the
greatest written_at, then the greatest put_id, whatever order writes arrive
in; a winning null value is a delete. Winners are found with one grouped max
over a struct, which combines map-side, so a hot cell never lands whole in
one task.

The stored state hashes cells into a fixed number of buckets. A merge reads
and rewrites only the buckets its writes touch; every other bucket stays in
the version that last wrote it, so a small batch of writes costs its buckets,
not the whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.arrivals import ARRIVAL_RECORDS_SQL, arrival_lines
from tally.plans.wide import FAMILIES, arrival_cells_sql, flat_rows, to_cells
from tally.session import run_dir
from tally.sinks.tables import bucket_count, read_latest_buckets, write_next_buckets, versions
from tally.sources.tables import read_table

CELL = ["table_name", "row_key", "family", "qualifier"]
PUT_SCHEMA = (
    "put_id bigint, table_name string, row_key string, family string, qualifier string, "
    "value binary, written_at timestamp"
)


def puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_puts")


def winners(put_rows: DataFrame) -> DataFrame:
    """The winning write of every cell, deletes included (value null)."""
    best = put_rows.groupBy(*CELL).agg(F.max(F.struct("written_at", "put_id", "value")).alias("_w"))
    return best.select(
        F.col("_w.put_id").alias("put_id"), *CELL, F.col("_w.value").alias("value"),
        F.col("_w.written_at").alias("written_at"),
    )


# Buckets of a new cell state; a state keeps the count it was first written with.
STATE_BUCKETS = 64


def cell_bucket(buckets: int):
    """The state bucket of a cell: a 64-bit hash of its four key columns, modulo `buckets`."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in CELL]), F.lit(buckets)).cast("int")


def upsert_cells(spark: SparkSession, state_root: str, new_puts: DataFrame, buckets: int = STATE_BUCKETS) -> int:
    """Merge `new_puts` into the versioned state under `state_root`; returns the new version.

    The state keeps deletes, so a write that arrives later with an older
    written_at still loses to them. Merging is a max, so applying the same
    writes again, or in any split into batches, gives the same state. Only the
    buckets the writes touch are read and rewritten; the list of touched
    buckets holds at most `buckets` numbers.
    """
    buckets = bucket_count(spark, state_root, buckets)
    cols = ["put_id", *CELL, "value", "written_at"]
    incoming = new_puts.select(*cols)
    touched = sorted(r[0] for r in incoming.select(cell_bucket(buckets).alias("b")).distinct().collect())
    if not touched:
        return versions(spark, state_root)[0] or 0
    current = read_latest_buckets(spark, state_root, PUT_SCHEMA, touched)
    merged = winners(current.select(*cols).unionByName(incoming)).select(*cols, cell_bucket(buckets).alias("bucket"))
    # Each touched bucket is spread over several tasks by a second, independent
    # hash, so the rewrite uses every shuffle partition and no task writes a
    # whole bucket; a task still writes only a few bucket folders.
    spread = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // len(touched))
    part = F.pmod(F.hash(*[F.col(c) for c in CELL]), F.lit(spread))
    laid_out = merged.repartition("bucket", part.alias("_part")) if spread > 1 else merged.repartition("bucket")
    return write_next_buckets(laid_out, state_root)


def current_cells(spark: SparkSession, state_root: str) -> DataFrame:
    """Live cells of the state: one row per cell whose winner has a value."""
    state = read_latest_buckets(spark, state_root, PUT_SCHEMA)
    return state.where(F.col("value").isNotNull()).select(*CELL, "value", "written_at", "put_id")


def apply_cell_puts(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Apply every cell write to a stored state and return the live cells."""
    state_root = state_root or run_dir(spark, "cell-state")
    upsert_cells(spark, state_root, puts(spark, data_dir))
    return current_cells(spark, state_root)


def written_qualifiers(put_rows: DataFrame) -> DataFrame:
    """For every row key, which of the declared cells have writes: a boolean column `<family>.<qualifier>` each."""
    return put_rows.groupBy("row_key").agg(*[
        F.bool_or((F.col("family") == family) & (F.col("qualifier") == q)).alias(f"{family}.{q}")
        for family, qualifiers in FAMILIES.items() for q in qualifiers
    ])


def arrival_cells_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded arrivals with all cell writes to their table applied: one row per cell that has a value.

    Any write is newer than the load. A loaded value has neither written_at nor
    put_id. Loaded rows meet the writes before they are taken apart into cells,
    so that only writes are grouped by cell.
    """
    cell = CELL[1:]
    written = puts(spark, data_dir).where(F.col("table_name") == "arrivals")
    rows = flat_rows(arrival_lines(spark, data_dir)).join(written_qualifiers(written), "row_key", "left")
    untouched = [
        F.when(~F.coalesce(F.col(f"`{family}.{q}`"), F.lit(False)), F.col(q)).alias(q)
        for family, qualifiers in FAMILIES.items() for q in qualifiers
    ]
    loaded = to_cells(rows.select("row_key", *untouched)).select(
        *cell, F.encode("value", "UTF-8").alias("value"),
        F.lit(None).cast("timestamp").alias("written_at"), F.lit(None).cast("long").alias("put_id"),
    )
    return loaded.unionByName(winners(written).select(*loaded.columns)).where(F.col("value").isNotNull())


def known_pair():
    pairs = [(F.col("family") == fam) & F.col("qualifier").isin(*cols) for fam, cols in FAMILIES.items()]
    return pairs[0] | pairs[1]


def wide_rows(cells: DataFrame) -> DataFrame:
    """Two-family rows from live cells of the declared qualifiers; absent cells are null."""
    known = cells.where(known_pair()).withColumn("_text", F.decode("value", "UTF-8"))
    picks = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("_text"))).alias(f"{fam}.{q}")
        for fam, cols in FAMILIES.items()
        for q in cols
    ]
    rows = known.groupBy("table_name", "row_key").agg(*picks)
    nested = [F.struct(*[F.col(f"`{fam}.{q}`").alias(q) for q in cols]).alias(fam) for fam, cols in FAMILIES.items()]
    return rows.select("table_name", "row_key", *nested)


def wide_rows_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_rows(winners(puts(spark, data_dir)).where(F.col("value").isNotNull()))


def unknown_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes to (family, qualifier) pairs outside the declared families, over all writes."""
    return (
        puts(spark, data_dir)
        .where(~known_pair())
        .groupBy("table_name", "family", "qualifier")
        .agg(
            F.count(F.lit(1)).alias("puts"),
            F.count_distinct("row_key").alias("row_keys"),
            F.max(F.octet_length("value")).alias("longest_value"),
        )
    )


def cell_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose newest instant holds two or more different values (null is a value).

    Two grouped aggregations, per (cell, instant) then per cell, both
    combining map-side; no self-join on the cell key.
    """
    per_instant = puts(spark, data_dir).groupBy(*CELL, "written_at").agg(
        F.count(F.lit(1)).alias("puts"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("_values"),
        F.max("put_id").alias("winner_put_id"),
    )
    newest = per_instant.groupBy(*CELL).agg(F.max(F.struct("written_at", "puts", "_values", "winner_put_id")).alias("_n"))
    return newest.where(F.col("_n._values") > 1).select(
        *CELL, F.col("_n.written_at").alias("written_at"), F.col("_n.puts").alias("puts"),
        F.col("_n.winner_put_id").alias("winner_put_id"),
    )


# Reference SQL (DuckDB dialect) over a view named cell_puts.
APPLY_CELL_PUTS_SQL = """
SELECT table_name, row_key, family, qualifier, value, written_at, put_id FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                               ORDER BY written_at DESC, put_id DESC) AS k FROM cell_puts) w
WHERE k = 1 AND value IS NOT NULL
"""

ARRIVAL_CELLS_CURRENT_SQL = f"""
WITH p AS (
  SELECT row_key, family, qualifier, value, written_at, put_id FROM cell_puts WHERE table_name = 'arrivals'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY written_at DESC, put_id DESC) = 1
)
SELECT * FROM p WHERE value IS NOT NULL
UNION ALL
SELECT row_key, family, qualifier, encode(value), NULL, NULL
FROM ({arrival_cells_sql(ARRIVAL_RECORDS_SQL)}) c ANTI JOIN p USING (row_key, family, qualifier)
WHERE value IS NOT NULL
"""

CELL_WRITE_CONFLICTS_SQL = """
WITH m AS (SELECT table_name, row_key, family, qualifier, max(written_at) AS written_at
           FROM cell_puts GROUP BY ALL)
SELECT table_name, row_key, family, qualifier, written_at, count(*) AS puts, max(put_id) AS winner_put_id
FROM cell_puts JOIN m USING (table_name, row_key, family, qualifier, written_at)
GROUP BY ALL
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1
"""

UNKNOWN_QUALIFIERS_SQL = """
SELECT table_name, family, qualifier, count(*) AS puts, count(DISTINCT row_key) AS row_keys,
       CAST(max(octet_length(value)) AS INTEGER) AS longest_value
FROM cell_puts
WHERE NOT ((family = 'origin' AND qualifier IN ('continent', 'country'))
        OR (family = 'entry' AND qualifier IN ('state', 'wayin', 'year', 'month', 'count')))
GROUP BY ALL
"""

WIDE_ROWS_FROM_CELLS_SQL = f"""
WITH c AS ({APPLY_CELL_PUTS_SQL})
SELECT table_name, row_key,
  struct_pack(
    continent := max(CASE WHEN family = 'origin' AND qualifier = 'continent' THEN decode(value) END),
    country := max(CASE WHEN family = 'origin' AND qualifier = 'country' THEN decode(value) END)) AS origin,
  struct_pack(
    state := max(CASE WHEN family = 'entry' AND qualifier = 'state' THEN decode(value) END),
    wayin := max(CASE WHEN family = 'entry' AND qualifier = 'wayin' THEN decode(value) END),
    year := max(CASE WHEN family = 'entry' AND qualifier = 'year' THEN decode(value) END),
    month := max(CASE WHEN family = 'entry' AND qualifier = 'month' THEN decode(value) END),
    count := max(CASE WHEN family = 'entry' AND qualifier = 'count' THEN decode(value) END)) AS entry
FROM c
WHERE (family = 'origin' AND qualifier IN ('continent', 'country'))
   OR (family = 'entry' AND qualifier IN ('state', 'wayin', 'year', 'month', 'count'))
GROUP BY table_name, row_key
"""

EXPORT_DATASET_SQL = "SELECT put_id, table_name, row_key, family, qualifier, value, written_at FROM cell_puts"
