"""Song plays landing as small comma-separated files, and the reports on them.

The lines table holds `line_id, file_name, landed_at, line_no, line`; a song
is the exact (song_title, artist_name) pair, never an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.fields import comma_fields, field_at, int_or_null
from tally.functions.time import utc_hour
from tally.operators.aggregate import asc, desc, rank_within, top_k
from tally.operators.numbering import count_overtakers
from tally.operators.sketches import frequent_items
from tally.sources.tables import read_table

PLAY_FIELDS = ["user_id", "song_id", "artist_id", "song_title", "artist_name", "platform"]
ID_FIELDS = ["user_id", "song_id", "artist_id"]
SONG = ["song_title", "artist_name"]
# Platform values a well-formed six-field line may carry.
PLATFORMS = ["mobile", "web"]


def play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_lines")


def play_records(lines: DataFrame) -> DataFrame:
    """One record per non-empty line: split on every comma, ids as bigint, empty text as null."""
    return with_play_fields(lines.where(F.col("line") != ""))


def with_play_fields(lines: DataFrame) -> DataFrame:
    parsed = lines.withColumn("_fields", comma_fields(F.col("line")))
    cols = []
    for i, name in enumerate(PLAY_FIELDS):
        text = field_at(F.col("_fields"), i)
        cols.append((int_or_null(text, "bigint", signed=False) if name in ID_FIELDS else text).alias(name))
    return parsed.select("*", F.size("_fields").alias("n_fields"), *cols).drop("_fields")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_records(play_lines(spark, data_dir))


def parse_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("line_id", "file_name", "landed_at", *PLAY_FIELDS)


def rejection_reason():
    ids_missing = F.col("user_id").isNull() | F.col("song_id").isNull() | F.col("artist_id").isNull()
    bad_platform = (F.col("n_fields") == 6) & F.col("platform").isNotNull() & ~F.col("platform").isin(*PLATFORMS)
    return (
        F.when(~F.col("n_fields").isin(5, 6), F.lit("fields"))
        .when(ids_missing, F.lit("id"))
        .when(bad_platform, F.lit("platform"))
    )


def quarantine(recs: DataFrame) -> DataFrame:
    return recs.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def quarantine_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(records(spark, data_dir))


def well_formed(recs: DataFrame) -> DataFrame:
    return recs.where(rejection_reason().isNull())


def _id_conflicts(recs: DataFrame, id_col: str, text_col: str, count_name: str, list_name: str) -> DataFrame:
    return (
        well_formed(recs)
        .groupBy(id_col)
        .agg(
            F.sort_array(F.collect_set(text_col)).alias(list_name),
            F.count(F.lit(1)).alias("plays"),
        )
        .select(id_col, F.size(list_name).cast("long").alias(count_name), list_name, "plays")
        .where(F.col(count_name) > 1)
    )


def song_title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids seen with two or more titles."""
    return _id_conflicts(records(spark, data_dir), "song_id", "song_title", "titles", "title_list")


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids seen with two or more names."""
    return _id_conflicts(records(spark, data_dir), "artist_id", "artist_name", "names", "name_list")


def file_table(lines: DataFrame) -> DataFrame:
    """One row per file: folder, landing time and line count."""
    return lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    ).withColumn("folder", F.regexp_extract(F.col("file_name"), r"^(.*)/[^/]*$", 1))


def late_play_files(spark: SparkSession, data_dir: str, ranges: int | None = None) -> DataFrame:
    """Files that landed after files of the same folder whose names sort later, and after how many."""
    files = file_table(play_lines(spark, data_dir))
    counted = count_overtakers(files, "file_name", "landed_at", by=["folder"], ranges=ranges)
    return counted.where(F.col("overtaken_by") > 0).select("file_name", "landed_at", "overtaken_by", "lines")


def duplicate_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files repeating an earlier-landed file line for line.

    Files are grouped by line count and two order-aware 64+32-bit content
    fingerprints; each candidate copy is then checked line by line against its
    original, so a fingerprint collision can never report a false copy.
    """
    lines = play_lines(spark, data_dir)
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("landed_at").alias("landed_at"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.hash("line", "line_no")).alias("_h2"),
    )
    sig = ["lines", "_h1", "_h2"]
    originals = prints.groupBy(*sig).agg(
        F.min(F.struct("landed_at", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_files")
    ).where(F.col("_files") > 1)
    candidates = prints.join(originals, sig).where(F.col("file_name") != F.col("_first.file_name")).select(
        "file_name", F.col("_first.file_name").alias("original_file"), "lines", "landed_at"
    )
    copy_lines = lines.select("file_name", "line_no", "line").join(candidates.select("file_name", "original_file"), "file_name")
    orig_lines = lines.select(
        F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("original_line")
    ).join(candidates.select("original_file").distinct(), "original_file", "left_semi")
    matched = copy_lines.join(orig_lines, ["original_file", "line_no"]).groupBy("file_name").agg(
        F.count_if(F.col("line") == F.col("original_line")).alias("_same")
    )
    return candidates.join(matched, "file_name").where(F.col("_same") == F.col("lines")).select(
        "file_name", "original_file", "lines", "landed_at"
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed plays of every file that doesn't repeat an earlier one line for line."""
    copies = duplicate_play_files(spark, data_dir).select("file_name")
    return well_formed(records(spark, data_dir)).join(copies, "file_name", "left_anti")


def listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct listeners and plays per song."""
    return records(spark, data_dir).groupBy(*SONG).agg(
        F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays")
    )


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners (2% relative standard error), exact plays."""
    return records(spark, data_dir).groupBy(*SONG).agg(
        F.approx_count_distinct("user_id", 0.02).alias("listeners_est"), F.count(F.lit(1)).alias("plays")
    )


def approx_top_songs(spark: SparkSession, data_dir: str, error: float = 0.0025) -> DataFrame:
    """Top ten songs by a one-pass play estimate that is off by at most error x N."""
    est = frequent_items(records(spark, data_dir), SONG, error, "plays_est")
    return top_k(est, [desc("plays_est"), asc("song_title"), asc("artist_name")], 10).select(
        "pos", *SONG, "plays_est"
    )


def play_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank lines, quarantined lines and distinct songs."""
    blank = F.col("line") == ""
    return with_play_fields(play_lines(spark, data_dir)).groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & rejection_reason().isNotNull()).alias("malformed"),
        F.count_distinct(F.when(~blank, F.struct(*SONG))).alias("songs"),
    )


def song_counts(recs: DataFrame, by: list[str]) -> DataFrame:
    return recs.groupBy(*by, *SONG).agg(F.count(F.lit(1)).alias("plays"))


def song_order():
    return [desc("plays"), asc("song_title"), asc("artist_name")]


def hot_songs_of(recs: DataFrame, batch: str = "file_name", k: int = 10) -> DataFrame:
    """The k most played songs of each batch (a file, or a micro-batch id)."""
    ranked = rank_within(song_counts(recs, [batch]), [batch], song_order(), k)
    return ranked.select(batch, F.col("pos").cast("int"), *SONG, "plays")


def song_line(title, artist, plays):
    """The printed line of one ranked song, a null shown as empty text."""
    return F.format_string(
        "%s, %s: %s streaming right now!",
        F.coalesce(title, F.lit("")), F.coalesce(artist, F.lit("")), plays.cast("string"),
    )


def song_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_counts(records(spark, data_dir), ["file_name"])


def hot_songs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, the ten most played songs: the stored-table form of the stream job."""
    return hot_songs_of(records(spark, data_dir))


def artist_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("song_title").alias("songs")
    )


def top_songs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = top_k(song_counts(records(spark, data_dir), []), song_order(), 10)
    return ranked.select("pos", *SONG, "plays")


def top_songs_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = records(spark, data_dir).withColumn("hour_start", utc_hour("landed_at"))
    return hot_songs_of(recs, "hour_start")


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).groupBy("platform").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


# Reference SQL (DuckDB dialect) over a view named play_lines: play records
# split on every comma, ids parsed as unsigned 64-bit integers.
PLAY_RECORDS_SQL = r"""
WITH s AS (
  SELECT line_id, file_name, landed_at, line_no, line, string_split(line, ',') AS f
  FROM play_lines WHERE line <> ''
)
SELECT line_id, file_name, landed_at, line_no, line, len(f) AS n_fields,
       CASE WHEN regexp_matches(f[1], '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
       CASE WHEN regexp_matches(f[2], '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS song_id,
       CASE WHEN regexp_matches(f[3], '^\s*[0-9]+\s*$') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS artist_id,
       nullif(f[4], '') AS song_title, nullif(f[5], '') AS artist_name, nullif(f[6], '') AS platform
FROM s
"""

QUARANTINE_PLAY_LINES_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT * FROM (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN n_fields NOT IN (5, 6) THEN 'fields'
              WHEN user_id IS NULL OR song_id IS NULL OR artist_id IS NULL THEN 'id'
              WHEN n_fields = 6 AND platform IS NOT NULL AND platform NOT IN ('mobile', 'web') THEN 'platform'
         END AS reason
  FROM r) q
WHERE reason IS NOT NULL
"""

LISTENERS_PER_SONG_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT song_title, artist_name, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM r GROUP BY song_title, artist_name
"""

HOT_SONGS_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL}),
c AS (SELECT file_name, song_title, artist_name, count(*) AS plays FROM r
      GROUP BY file_name, song_title, artist_name)
SELECT file_name, pos, song_title, artist_name, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY plays DESC,
         song_title ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS pos FROM c) x
WHERE pos <= 10
"""

TOP_SONGS_PER_HOUR_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL}),
c AS (SELECT date_trunc('hour', landed_at) AS hour_start, song_title, artist_name, count(*) AS plays
      FROM r GROUP BY ALL)
SELECT hour_start, pos, song_title, artist_name, plays FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY plays DESC,
         song_title ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS pos FROM c) x
WHERE pos <= 10
"""

LATE_PLAY_FILES_SQL = r"""
WITH f AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
         regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder
  FROM play_lines GROUP BY file_name
)
SELECT a.file_name, a.landed_at, count(*) AS overtaken_by, a.lines
FROM f a JOIN f b ON a.folder = b.folder AND b.file_name > a.file_name AND b.landed_at < a.landed_at
GROUP BY a.file_name, a.landed_at, a.lines
"""

DUPLICATE_PLAY_FILES_SQL = r"""
WITH f AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
         string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS body
  FROM play_lines GROUP BY file_name
), o AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY lines, body ORDER BY landed_at, file_name) AS original_file
  FROM f
)
SELECT file_name, original_file, lines, landed_at FROM o WHERE file_name <> original_file
"""

PLAY_FILE_SUMMARY_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL}),
q AS ({QUARANTINE_PLAY_LINES_SQL}),
p AS (SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
             count(*) FILTER (WHERE line = '') AS blank_lines FROM play_lines GROUP BY file_name),
m AS (SELECT file_name, count(*) AS malformed FROM q GROUP BY file_name),
s AS (SELECT file_name, count(DISTINCT (song_title, artist_name)) AS songs FROM r GROUP BY file_name)
SELECT p.file_name, p.landed_at, p.lines, p.blank_lines,
       coalesce(m.malformed, 0) AS malformed, coalesce(s.songs, 0) AS songs
FROM p LEFT JOIN m USING (file_name) LEFT JOIN s USING (file_name)
"""

PARSE_PLAY_LINES_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT line_id, file_name, landed_at, user_id, song_id, artist_id, song_title, artist_name, platform FROM r
"""

WELL_FORMED_PLAYS_SQL = f"""
SELECT * FROM ({PLAY_RECORDS_SQL}) r
WHERE n_fields IN (5, 6) AND user_id IS NOT NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL
  AND NOT (n_fields = 6 AND platform IS NOT NULL AND platform NOT IN ('mobile', 'web'))
"""

SONG_TITLE_CONFLICTS_SQL = f"""
WITH w AS ({WELL_FORMED_PLAYS_SQL})
SELECT song_id, count(DISTINCT song_title) AS titles, list_sort(list(DISTINCT song_title)) AS title_list,
       count(*) AS plays
FROM w GROUP BY song_id HAVING count(DISTINCT song_title) > 1
"""

ARTIST_NAME_CONFLICTS_SQL = f"""
WITH w AS ({WELL_FORMED_PLAYS_SQL})
SELECT artist_id, count(DISTINCT artist_name) AS names, list_sort(list(DISTINCT artist_name)) AS name_list,
       count(*) AS plays
FROM w GROUP BY artist_id HAVING count(DISTINCT artist_name) > 1
"""

SONG_COUNTS_PER_FILE_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT file_name, song_title, artist_name, count(*) AS plays FROM r GROUP BY ALL
"""

ARTIST_PLAY_COUNTS_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT artist_name, count(*) AS plays, count(DISTINCT song_title) AS songs FROM r GROUP BY artist_name
"""

TOP_SONGS_OVERALL_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL}),
c AS (SELECT song_title, artist_name, count(*) AS plays FROM r GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_title ASC NULLS LAST, artist_name ASC NULLS LAST)
            AS INTEGER) AS pos, song_title, artist_name, plays
FROM c ORDER BY pos LIMIT 10
"""

PLAYS_BY_PLATFORM_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT platform, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM r GROUP BY platform
"""

RUNNING_SONG_COUNTS_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL})
SELECT song_title, artist_name, count(*) AS plays FROM r GROUP BY ALL
"""

HOT_SONGS_CONSOLE_SQL = f"""
WITH r AS ({PLAY_RECORDS_SQL}),
c AS (SELECT file_name, song_title, artist_name, count(*) AS plays FROM r GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY plays DESC,
             song_title ASC NULLS LAST, artist_name ASC NULLS LAST) AS INTEGER) AS line_no FROM c)
SELECT file_name, line_no,
       CASE WHEN line_no <= 10
            THEN coalesce(song_title, '') || ', ' || coalesce(artist_name, '') || ': ' || plays
                 || ' streaming right now!'
            ELSE '...' END AS text
FROM k WHERE line_no <= 11
"""

WRITE_ENCODED_SQL = "SELECT line FROM play_lines"

IMPORT_DATASET_SQL = "SELECT line_id, file_name, landed_at, line_no, line FROM play_lines"
