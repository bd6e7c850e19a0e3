"""Removed bytes against comparing every passage with every other; all texts are made up for the test."""

import random
from collections import Counter

import pytest

from ticketlake.llm.suffix_dedup import phrases, remove_repeated_passages


def by_hand(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(c for i, c in enumerate(t) if i not in gone))
    return out


@pytest.mark.parametrize("length", [16, 40])
def test_matches_comparing_every_passage(spark, length):
    rng = random.Random(length)
    shared = ["".join(rng.choices("abcdé ", k=rng.randint(length, 3 * length))) for _ in range(6)]
    texts = [None, "", "short", "x" * 300, "ab" * 150, shared[0], shared[0], shared[0] + "!"]
    for _ in range(60):
        parts = [rng.choice(shared)[rng.randint(0, 9):rng.randint(length - 5, 99)] if rng.random() < 0.5
                 else "".join(rng.choices("abcdé ", k=rng.randint(1, 60))) for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
    rows = [(i % 50 or None, t, "x", b"y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string, removed binary").repartition(4)
    found = remove_repeated_passages(docs, length).collect()
    expected = Counter((r[0], len((r[1] or "").encode()), kept) for r, kept in zip(rows, by_hand(texts, length)))
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["kept"])) for r in found) == expected
    assert all(sum(s["stop"] - s["start"] for s in r["removed"]) == r["n_bytes"] - len(r["kept"]) for r in found)
    assert all(a["stop"] < b["start"] for r in found for a, b in zip(r["removed"], r["removed"][1:]))


def test_equal_passages_have_equal_triggers():
    rng = random.Random(1)
    passage = rng.randbytes(40)
    distances = set()
    for _ in range(50):
        before = rng.randbytes(rng.randint(0, 90))
        first, end, trigger = phrases(before + passage + rng.randbytes(rng.randint(0, 90)), 40)
        place = next(i for i in range(len(first)) if first[i] <= len(before) < end[i])
        distances.add(int(trigger[place]) - len(before))
    assert len(distances) == 1


def test_no_rows_and_a_very_long_text(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    rng = random.Random(3)
    lone = "".join(rng.choices("abcdefgh", k=1_000_000))
    row = remove_repeated_passages(spark.createDataFrame([(1, lone + " " * 500_000 + lone[:300])], schema)).first()
    assert bytes(row["kept"]).decode() == lone[300:]
