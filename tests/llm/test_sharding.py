"""Balance, slots and movement of ring shards."""

from collections import Counter, defaultdict

from ticketlake.llm.sharding import assign_shards


def rows_of(docs, shards, slack=0.0):
    return assign_shards(docs, shards, slack).collect()


def test_sizes_differ_by_one_and_slots_have_no_gaps(spark):
    docs = spark.createDataFrame([(i % 900, "é" * (i % 7)) for i in range(1000)] + [(None, None)] * 3 + [(None, "x")],
                                 "doc_id long, text string")
    slots = defaultdict(list)
    for row in rows_of(docs, 7):
        slots[row["shard"]].append(row["slot"])
    assert sorted(map(len, slots.values())) == [143, 143, 143, 143, 144, 144, 144]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows_of(docs, 8)} == {(1, 2, 3904355907), (2, 1, 0)}
    assert rows_of(docs.limit(0), 8) == []


def test_slack_bounds_load_and_movement(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "'t' as text")
    before = {r["doc_id"]: r["shard"] for r in rows_of(docs, 8, slack=0.25)}
    after = {r["doc_id"]: r["shard"] for r in rows_of(docs, 9, slack=0.25)}
    assert max(Counter(before.values()).values()) <= 1251
    assert sum(before[i] != after[i] for i in before) < 8000 * 0.3
