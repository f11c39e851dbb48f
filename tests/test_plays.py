"""Play reports against DuckDB reference SQL, brute force and exact counts."""

import pytest
from pyspark.sql import functions as F

from tally.plans import plays as P
from tests.helpers import assert_same, duck, rows_of


@pytest.mark.parametrize(
    "query, sql",
    [
        (P.quarantine_play_lines, P.QUARANTINE_PLAY_LINES_SQL),
        (P.listeners_per_song, P.LISTENERS_PER_SONG_SQL),
        (P.hot_songs_table, P.HOT_SONGS_SQL),
        (P.top_songs_per_hour, P.TOP_SONGS_PER_HOUR_SQL),
        (P.late_play_files, P.LATE_PLAY_FILES_SQL),
        (P.duplicate_play_files, P.DUPLICATE_PLAY_FILES_SQL),
        (P.play_file_summary, P.PLAY_FILE_SUMMARY_SQL),
    ],
)
def test_against_reference_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sql, sf_mid)


def test_approx_listeners_within_bounds(spark, sf_mid):
    exact = {(r[0], r[1]): r[2] for r in rows_of(P.listeners_per_song(spark, sf_mid))}
    est = {(r[0], r[1]): r[2] for r in rows_of(P.approx_listeners_per_song(spark, sf_mid))}
    assert exact.keys() == est.keys()
    close = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - v) <= 0.15 * v + 1 for k, v in exact.items())


def test_approx_top_songs_within_bounds(spark, sf_mid):
    recs = P.records(spark, sf_mid)
    n = recs.count()
    exact = {(r[0], r[1]): r[2] for r in rows_of(P.song_counts(recs, []))}
    tenth = sorted(exact.values(), reverse=True)[9]
    top = P.approx_top_songs(spark, sf_mid).collect()
    assert [r.pos for r in top] == list(range(1, 11))
    listed = {(r.song_title, r.artist_name) for r in top}
    for r in top:
        true = exact[(r.song_title, r.artist_name)]
        assert abs(r.plays_est - true) <= 0.005 * n
        assert true >= tenth - 0.01 * n
    for song, plays in exact.items():
        if plays > tenth + 0.01 * n:
            assert song in listed


def test_top_songs_overall_matches_brute_force(spark, sf_mid):
    sql = f"""WITH r AS ({P.PLAY_RECORDS_SQL})
      SELECT song_title, artist_name, count(*) AS plays FROM r GROUP BY ALL
      ORDER BY plays DESC, song_title ASC NULLS LAST, artist_name ASC NULLS LAST LIMIT 10"""
    con_rows = duck(sql, sf_mid)
    got = P.top_songs_overall(spark, sf_mid).collect()
    assert sorted((r.song_title, r.artist_name, r.plays) for r in got) == sorted(con_rows)
    assert [r.pos for r in got] == list(range(1, 11))


def test_small_batches_reset_counts(spark):
    # Made-up plays: two files; the second must not inherit counts of the first.
    rows = [
        (0, "f0", 1, "1,10,100,Tide,Mara,web"),
        (1, "f0", 2, "2,10,100,Tide,Mara,mobile"),
        (2, "f0", 3, "2,11,100,Tide,Mara,mobile"),
        (3, "f0", 4, "3,10,101,Ember,Olo"),
        (4, "f0", 5, "4,12,101,Tide,Olo,web"),
        (5, "f1", 1, "5,10,101,Ember,Olo,web"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").withColumn(
        "landed_at", F.current_timestamp()
    )
    top = P.hot_songs_of(P.play_records(lines), k=2).collect()
    assert [(r.file_name, r.pos, r.song_title, r.artist_name, r.plays) for r in sorted(top)] == [
        ("f0", 1, "Tide", "Mara", 3),
        ("f0", 2, "Ember", "Olo", 1),
        ("f1", 1, "Ember", "Olo", 1),
    ]


def test_late_files_with_many_name_ranges(spark, sf_mid):
    # Tiny ranges force the later-name minimum to be carried across range borders.
    assert_same(P.late_play_files(spark, sf_mid, ranges=40), P.LATE_PLAY_FILES_SQL, sf_mid)


def test_frequent_items_bound_with_tiny_capacity(spark):
    from tally.operators.sketches import frequent_items

    # Made-up skewed keys, with nulls, over many small Arrow batches.
    rows = [(f"k{i % 7}" if i % 3 else f"rare{i}", None if i % 11 == 0 else "a") for i in range(4000)]
    df = spark.createDataFrame(rows, "t string, a string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        est = {(r.t, r.a): r.n for r in frequent_items(df, ["t", "a"], 0.05, "n").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    exact = {}
    for key in rows:
        exact[key] = exact.get(key, 0) + 1
    for key, n in est.items():
        assert exact[key] - 0.05 * len(rows) <= n <= exact[key]
    for key, n in exact.items():
        if n > 0.05 * len(rows):
            assert key in est
