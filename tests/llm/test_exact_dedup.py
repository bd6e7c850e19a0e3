"""Exact duplicates, colliding keys and the bucket directory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ticketlake.llm.exact_dedup import exact_duplicates, split_buckets

ROWS = [(1, "a"), (2, "a"), (3, "A"), (4, None), (5, ""), (6, "b" * 200_000), (7, "b" * 200_000),
        (8, "a "), (None, "a"), (None, "alone"), (9, "é"), (9, "é"), (10, "é")]


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for i, text in rows:
        ids = groups[text or ""]
        keep = max((g for g in ids if g is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("key", [F.xxhash64, lambda text: F.length(text).cast("long")])
@pytest.mark.parametrize("bucket_entries", [2, 1000])
def test_matches_grouping_by_text(spark, key, bucket_entries):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ROWS], "doc_id long, text string, keep_id string")
    found = exact_duplicates(docs, key=key, bucket_entries=bucket_entries).collect()
    assert sorted(map(tuple, found), key=str) == expected(ROWS)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_overfull_buckets_split():
    assert split_buckets({0: 5, 1: 5, 7: 1}, most=20, max_depth=3) == [0] * 8
    assert split_buckets({0: 5, 1: 5, 7: 1}, most=6, max_depth=3) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert split_buckets({0: 50}, most=6, max_depth=2) == [0, 1, 2, 2]
