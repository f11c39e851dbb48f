"""Song recommendations against brute force over all pairs, and the related songs they come from."""

import pytest

from tally.llm.common import dealt
from tally.plans import recommend
from tests.helpers import assert_same


# With tiny pieces, the songs of nearly every listener are paired in several groups.
@pytest.mark.parametrize("piece", [256, 3])
def test_recommendations_match_all_pairs(spark, sf_mid, scratch, monkeypatch, piece):
    monkeypatch.setattr(recommend, "PIECE", piece)
    assert_same(recommend.recommend_songs(spark, sf_mid, f"{scratch}/out"), recommend.RECOMMEND_SONGS_SQL, sf_mid)


def test_related_songs_are_stored(spark, scratch):
    # Made-up plays: Ann and Bo share two songs, Cy has heard one of them; repeats and unnamed songs don't count.
    plays = ["1,1,1,Tide,Mara", "1,2,1,Ember,Olo", "1,1,1,Tide,Mara", "2,1,1,Tide,Mara", "2,2,1,Ember,Olo", "2,3,1,Ash,Olo",
             "3,1,1,Tide,Mara", "3,4,1,,Olo", "x,4,1,Dusk,Olo", "4,5,1,Lone,Ivo"]
    spark.createDataFrame([(i, "f", 1, i, p) for i, p in enumerate(plays)], "line_id long, file_name string, landed_at int, line_no long, line string"
                          ).write.parquet(f"{scratch}/in/play_lines.parquet")
    found = recommend.recommend_songs(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, "Ash", "Olo", 2), (3, 1, "Ember", "Olo", 2), (3, 2, "Ash", "Olo", 1)]
    related = spark.read.parquet(f"{scratch}/out/related").where("song_title = 'Tide'").orderBy("pos").collect()
    assert [tuple(r) for r in related] == [("Tide", "Mara", 1, "Ember", "Olo", 2), ("Tide", "Mara", 2, "Ash", "Olo", 1)]


def test_pairs_of_songs_are_counted_where_they_are_made(spark):
    # Made-up listens: 1 and 2 share songs 10 and 11, 3 knows one song only.
    listens = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 11), (2, 10), (3, 12)], "user_id long, song long")
    shared = recommend.shared_listeners(listens)
    assert sorted(tuple(r) for r in shared.collect()) == [(10, 11, 2), (10, 12, 1), (11, 12, 1)]
    after_pairing = shared._jdf.queryExecution().executedPlan().toString().partition("Generate explode")[0]
    assert "HashAggregate" in after_pairing and "Exchange" not in after_pairing


def test_listens_kept_by_listener_are_shuffled_once(spark):
    # Made-up listens, as above.
    rows = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 11), (2, 10), (3, 12)], "user_id long, song long")
    shared = recommend.shared_listeners(dealt(rows, "user_id", 8, "listens"))
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(one" in plan
    assert sorted(tuple(r) for r in shared.collect()) == [(10, 11, 2), (10, 12, 1), (11, 12, 1)]


def test_without_usable_plays_nobody_gets_songs(spark, scratch):
    # Made-up lines: blank, without a listener, without a title, with too few fields.
    lines = ["", ",1,1,Tide,Mara", "1,1,1,,Mara", "1,2"]
    spark.createDataFrame([(i, "f", 1, i, t) for i, t in enumerate(lines)], "line_id long, file_name string, landed_at int, line_no long, line string"
                          ).write.parquet(f"{scratch}/in/play_lines.parquet")
    assert recommend.recommend_songs(spark, f"{scratch}/in", f"{scratch}/out").collect() == []
