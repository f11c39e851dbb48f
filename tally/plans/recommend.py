"""Song recommendations: what the listeners of a listener's songs also played."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.common import dealt
from tally.operators.aggregate import rank_within
from tally.plans.plays import SONG, WELL_FORMED_PLAYS_SQL, records, well_formed
from tally.session import run_dir
from tally.sinks.tables import saved

#: Songs of one listener that are paired in one go; a longer list is cut into pieces of about this size.
PIECE = 256


def numbered_songs(listens: DataFrame) -> DataFrame:
    """Every song with a number; numbers rise with song_title, then artist_name, in byte order."""
    songs = listens.select(*SONG).distinct().repartitionByRange(*SONG).sortWithinPartitions(*SONG)
    return songs.select(F.monotonically_increasing_id().alias("song"), *SONG)


def shared_listeners(listens: DataFrame) -> DataFrame:
    """(a, b, shared) for songs a < b with listeners in common, from distinct (user_id, song) rows.

    Songs are dealt into parts. Every two parts meet in a group of their own,
    with the lists of all listeners who know both. So each pair of songs is
    counted in one task, and only lists are shuffled, never pairs. No task makes
    all pairs of a heavy listener.
    """
    tasks = int(listens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    longest = listens.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    parts = max(ceil(2 * sqrt(tasks)), ceil(longest / PIECE))
    cut = listens.groupBy("user_id", F.pmod(F.xxhash64("song"), F.lit(parts)).cast("int").alias("one")).agg(F.collect_list("song").alias("one_songs"))
    # Both sides lie together by listener if the listens do, so there is nothing to gain by a broadcast.
    met = cut.join(cut.toDF("user_id", "other", "other_songs").hint("merge"), "user_id").where("one < other OR one = other AND size(one_songs) > 1")
    # A fixed number of tasks: the lists are small, what they expand to isn't.
    lists = met.drop("user_id").repartition(tasks, "one", "other")
    pairs = lists.select("one", "other", "other_songs", F.explode("one_songs").alias("x")).select(
        "one", "other", "x", F.explode("other_songs").alias("y")).where("one < other OR x < y")
    # Grouped by parts too, so that the rows stay where they are.
    return pairs.groupBy("one", "other", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(
        F.count(F.lit(1)).alias("shared")).drop("one", "other")


def related_songs(shared: DataFrame, k: int) -> DataFrame:
    """For every song a, the k songs b that share most listeners with it."""
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return rank_within(shared.select(F.inline(both), "shared"), ["a"], [F.desc("shared"), F.asc("b")], k)


def named(df: DataFrame, songs: DataFrame, number: str, names: list[str]) -> DataFrame:
    return df.join(songs.select(F.col("song").alias(number), *[F.col(c).alias(n) for c, n in zip(SONG, names)]), number)


def recommend_songs(spark: SparkSession, data_dir: str, target: str | None = None, k: int = 10) -> DataFrame:
    """Up to k songs for each listener that they haven't played, best first.

    A song's score adds up how many listeners it shares with each of the
    listener's songs it is related to; equal scores go by name. Playing a song
    again counts once. Malformed plays and unnamed songs don't count. Also
    writes the related songs of every song to `<target>/related`.
    """
    target = target or run_dir(spark, "recommendations")
    plays = well_formed(records(spark, data_dir)).dropna(subset=SONG)
    heard = saved(plays.select("user_id", *SONG), f"{target}/heard")
    songs = saved(numbered_songs(heard), f"{target}/songs")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Repeats are dropped by number, as names take far more room. All later steps group by listener.
    listens = dealt(heard.join(songs, SONG).select("user_id", "song").distinct(), "user_id", tasks, "listens")
    related = saved(related_songs(shared_listeners(listens), k), f"{target}/related-numbers")
    names = named(named(related, songs, "a", SONG), songs, "b", ["related_title", "related_artist"])
    names.select(*SONG, "pos", "related_title", "related_artist", "shared").write.parquet(f"{target}/related")

    # One row per song, so that a song heard by most listeners meets one row only. Whole lists go to the
    # listener's task, each with the song itself, without a number, to mark it as heard. A song that has
    # no related ones is related to none.
    lists = related.groupBy(F.col("a").alias("song")).agg(F.collect_list(F.struct("b", "shared")).alias("related"))
    marked = lists.select("song", F.array_append("related", F.struct(F.col("song").alias("b"), F.lit(None).cast("long").alias("shared"))).alias("related"))
    offers = listens.join(marked, "song").select("user_id", "related").repartition(tasks, "user_id").select("user_id", F.inline("related"))
    scores = offers.groupBy("user_id", F.col("b").alias("song")).agg(F.sum("shared").alias("score"), F.bool_or(F.col("shared").isNull()).alias("heard"))
    best = rank_within(scores.where("NOT heard").drop("heard"), ["user_id"], [F.desc("score"), F.asc("song")], k)
    return best.join(songs, "song").select("user_id", F.col("pos").cast("int"), *SONG, "score")


# Reference SQL (DuckDB dialect) over a view named play_lines.
RECOMMEND_SONGS_SQL = f"""
WITH h AS (
  SELECT DISTINCT user_id, song_title AS t, artist_name AS n FROM ({WELL_FORMED_PLAYS_SQL})
  WHERE song_title IS NOT NULL AND artist_name IS NOT NULL
), c AS (
  SELECT a.t, a.n, b.t AS bt, b.n AS bn, count(*) AS shared FROM h a JOIN h b ON a.user_id = b.user_id AND (a.t, a.n) <> (b.t, b.n)
  GROUP BY ALL
), r AS (
  SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY t, n ORDER BY shared DESC, bt, bn) <= 10
), s AS (
  SELECT h.user_id, bt, bn, CAST(sum(shared) AS BIGINT) AS score FROM h JOIN r USING (t, n)
  LEFT JOIN h heard ON heard.user_id = h.user_id AND heard.t = bt AND heard.n = bn WHERE heard.t IS NULL GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, bt, bn) AS INTEGER) AS pos, bt AS song_title,
       bn AS artist_name, score
FROM s QUALIFY pos <= 10
"""
