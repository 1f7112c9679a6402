from __future__ import annotations

from collections import Counter, defaultdict

from ratewise.llm.sharding import assign_shards, bounded_flow


def test_counts_differ_by_one_and_slots_have_no_gap(odd_docs, docs):
    for df in (odd_docs, docs.select("doc_id", "lang")):
        slots = defaultdict(list)
        for r in assign_shards(df, "doc_id", 7, points=16).collect():
            slots[r.shard].append(r.slot)
        sizes = [len(slots[s]) for s in range(7)]
        assert sum(sizes) == df.count() and max(sizes) - min(sizes) <= 1
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_one_key_with_a_third_of_the_rows_fills_several_shards(spark):
    df = spark.range(300).selectExpr("if(id % 3 = 0, null, id) key", "id")
    assert set(Counter(r.shard for r in assign_shards(df, "key", 6, points=8).collect()).values()) == {50}


def test_few_rows_move_when_a_shard_is_added(spark):
    df = spark.range(5000)
    before, after = ({r.id: r.shard for r in assign_shards(df, "id", n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.25 * len(before)


def test_overflow_continues_clockwise():
    assert bounded_flow([4, 0, 0], [0, 1, 2], 3) == [(0, 0, 0, 0), (0, 2, 1, 0), (0, 3, 2, 0)]


def test_empty_table(no_docs):
    assert assign_shards(no_docs, "doc_id", 3).count() == 0
