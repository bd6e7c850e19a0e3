"""Benchmark passages in documents against a search of all windows."""

import random
import re

import pytest

from ticketlake.llm.decontaminate import contamination

WORD = re.compile("[^\\x00-\\x2f\\x3a-\\x60\\x7b-\\x7f]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window):
    out = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            parts = words(item_text)
            for i in range(max(1, len(parts) - window + 1) if parts else 0):
                part = parts[i:i + window]
                for at in range(len(own) - len(part) + 1):
                    if own[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(item)
        out.append((doc, len(own), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [40, 10**6])
def test_matches_search_of_all_windows(spark, block_chars):
    rng = random.Random(block_chars)
    pool = ["A", "b", "É", "été", "x1", "日本"]
    text = lambda n: "".join(rng.choice(pool) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.randint(1, 8))) for i in range(12)] + [(2, "b b"), (None, "x1 x1"), (90, None), (91, "..")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(60, None), (61, ""), (None, "b b"), (5, "b b b")]
    found = contamination(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, items string"),
                          spark.createDataFrame(items, "item_id long, text string"), window=4,
                          block_chars=block_chars).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str) == \
        expected(docs, items, 4)


def test_spans_point_into_the_original_text(spark):
    docs = spark.createDataFrame([(1, "Ünïcode first: What IS, the answer?! end")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "what is the ANSWER")], "item_id long, text string")
    span = contamination(docs, items).first()["spans"][0]
    assert docs.first()["text"][span["start"]:span["end"]] == "What IS, the answer"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items.limit(0)).first()["n_hit"] == 0
