"""The song catalog: one entry per song, whatever the spellings and ids its plays came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.components import connected_components
from tally.plans.arrivals import normalized
from tally.plans.plays import clean_records
from tally.session import run_dir
from tally.sinks.tables import saved
from tally.streaming.play_history import CLEAN_PLAYS_SQL


def same_songs(spellings: DataFrame) -> DataFrame:
    """(title, artist_id, entry_id): the smallest artist_id that is the same song, for those that aren't it themselves.

    Artists of one title are linked when they share a name. Each is linked
    with the smallest artist of that name, so a name has no more links than artists.
    """
    named = spellings.where("name IS NOT NULL").select("title", "name", "artist_id").distinct()
    first = named.groupBy("title", "name").agg(F.min("artist_id").alias("first_id"))
    links = named.join(first, ["title", "name"]).select(
        F.struct("title", "artist_id").alias("a"), F.struct("title", F.col("first_id").alias("artist_id")).alias("b"))
    return connected_components(links).select("node.title", "node.artist_id", F.col("root.artist_id").alias("entry_id"))


def catalog_entries(placed: DataFrame) -> DataFrame:
    """One row per (title, entry_id), named as most of its plays are."""
    plays_with = lambda column: F.sum("plays").over(Window.partitionBy("title", "entry_id", column))
    exact = placed.groupBy("title", "entry_id", "song_title", "artist_name").agg(F.sum("plays").alias("plays"))
    # One shuffle serves both counts and the entry itself.
    counted = exact.repartition("title", "entry_id").select("*", plays_with("song_title").alias("_title"), plays_with("artist_name").alias("_name"))
    named = F.when(F.col("artist_name").isNotNull(), F.struct(-F.col("_name"), "artist_name"))
    return counted.groupBy("title", "entry_id").agg(
        F.min(F.struct(-F.col("_title"), "song_title"))["song_title"].alias("song_title"), F.min(named)["artist_name"].alias("artist_name"),
        F.count(F.lit(1)).alias("spellings"), F.sum("plays").alias("plays"))


def song_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One row per song: its smallest artist_id, usual title and artist name, number of spellings, and plays.

    Two plays are of the same song if their titles are equal and so are their
    artists' ids or names, directly or over other plays. Letter case and
    surrounding spaces don't matter; a missing name equals none. Song ids are
    ignored, as different songs share them. Below `target`, `songs` gets the
    catalog and `entries` the catalog entry of every exact title and artist_id.
    """
    target = target or run_dir(spark, "song-catalog")
    exact = ["song_title", "artist_id", "artist_name"]
    plays = clean_records(spark, data_dir).where("song_title IS NOT NULL").groupBy(*exact).agg(F.count(F.lit(1)).alias("plays"))
    spellings = saved(plays.select("*", normalized(F.col("song_title")).alias("title"), normalized(F.col("artist_name")).alias("name")), f"{target}/spellings")
    placed = spellings.join(same_songs(spellings), ["title", "artist_id"], "left").withColumn("entry_id", F.coalesce("entry_id", "artist_id"))
    songs = saved(catalog_entries(placed), f"{target}/named")
    placed.select("title", "entry_id", "song_title", "artist_id").distinct().join(
        songs.select("title", "entry_id", F.col("song_title").alias("entry_title")), ["title", "entry_id"]
    ).select("song_title", "artist_id", F.col("entry_id").alias("entry_artist_id"), "entry_title").write.parquet(f"{target}/entries")
    return saved(songs.select(F.col("entry_id").alias("artist_id"), "song_title", "artist_name", "spellings", "plays"), f"{target}/songs")


# Reference SQL (DuckDB dialect) over a view named play_lines.
SONG_CATALOG_SQL = f"""
WITH RECURSIVE p AS MATERIALIZED (
  SELECT lower(trim(song_title)) AS k, lower(trim(artist_name)) AS n, song_title, artist_id, artist_name, count(*) AS plays
  FROM ({CLEAN_PLAYS_SQL}) WHERE song_title IS NOT NULL GROUP BY ALL
), e AS MATERIALIZED (SELECT DISTINCT k, a.artist_id AS x, b.artist_id AS y FROM p a JOIN p b USING (k, n)),
r AS (SELECT k, artist_id AS x, artist_id AS y FROM p UNION SELECT r.k, r.x, e.y FROM r JOIN e ON r.k = e.k AND r.y = e.x),
g AS (SELECT k, x AS artist_id, min(y) AS entry FROM r GROUP BY k, x),
q AS (SELECT k, entry, song_title, artist_name, sum(plays) AS plays FROM p JOIN g USING (k, artist_id) GROUP BY ALL),
t AS (SELECT k, entry, song_title FROM q GROUP BY k, entry, song_title
      QUALIFY row_number() OVER (PARTITION BY k, entry ORDER BY sum(plays) DESC, song_title) = 1),
a AS (SELECT k, entry, artist_name FROM q WHERE artist_name IS NOT NULL GROUP BY k, entry, artist_name
      QUALIFY row_number() OVER (PARTITION BY k, entry ORDER BY sum(plays) DESC, artist_name) = 1)
SELECT entry AS artist_id, t.song_title, a.artist_name, count(*) AS spellings, CAST(sum(plays) AS BIGINT) AS plays
FROM q JOIN t USING (k, entry) LEFT JOIN a USING (k, entry) GROUP BY ALL
"""
