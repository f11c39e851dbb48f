"""Streaming jobs on small made-up landing folders: per-batch resets, restarts, exactly-once."""

import os

from tally.streaming import drain as D


def drop_file(root, name, lines, mtime):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))


# Made-up plays: batch 0 and batch 1 from the fixture description, plus a later third file.
FIRST = ["1,10,100,Tide,Mara,web", "2,10,100,Tide,Mara,mobile", "2,11,100,Tide,Mara,mobile",
         "3,10,101,Ember,Olo", "4,12,101,Tide,Olo,web", ""]
SECOND = ["5,10,101,Ember,Olo,web"]
THIRD = [f"{i},20,200,Song {i % 12},Band,web" for i in range(30)]


def test_drain_once_is_exactly_once(spark, scratch):
    schema = D.ITEM_SCHEMA
    items = [(i, "q", 1, i, i % 100, None) for i in range(1, 21)]
    df = spark.createDataFrame(items, schema)
    df.where("seq <= 12").coalesce(1).write.parquet(f"{scratch}/land/part1")
    assert D.drain_once(spark, f"{scratch}/land/*", f"{scratch}/t", f"{scratch}/ck") == 1
    assert D.drain_once(spark, f"{scratch}/land/*", f"{scratch}/t", f"{scratch}/ck") == 0
    # Items 10..20 land, 10..12 a second time (redelivered).
    df.where("seq >= 10").coalesce(1).write.parquet(f"{scratch}/land/part2")
    D.drain_once(spark, f"{scratch}/land/*", f"{scratch}/t", f"{scratch}/ck")
    got = sorted(r.seq for r in D.drained(spark, f"{scratch}/t").collect())
    assert got == list(range(1, 21))


def test_drain_compares_only_touched_blocks(spark, scratch):
    schema = D.ITEM_SCHEMA
    df = spark.createDataFrame([(i, "q", 1, i, 1, None) for i in range(1, 41)], schema)
    df.where("seq <= 25").coalesce(1).write.parquet(f"{scratch}/land/p1")
    D.drain_once(spark, f"{scratch}/land/*", f"{scratch}/t", f"{scratch}/ck", block_size=10)
    df.where("seq >= 21").coalesce(1).write.parquet(f"{scratch}/land/p2")
    D.drain_once(spark, f"{scratch}/land/*", f"{scratch}/t", f"{scratch}/ck", block_size=10)
    assert sorted(r.seq for r in D.drained(spark, f"{scratch}/t").collect()) == list(range(1, 41))
    assert sorted(p for p in os.listdir(f"{scratch}/t") if p.startswith("seq_block=")) == [
        f"seq_block={b}" for b in range(5)
    ]
