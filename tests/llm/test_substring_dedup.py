"""Removed passages against a search of all windows in document order."""

import random

import pytest

from ticketlake.llm import substring_dedup
from ticketlake.llm.substring_dedup import remove_repeats


def expected(docs, window):
    found, out = {}, []
    for doc, text in docs:
        words = (text or "").split()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if doc is not None:
                found[key] = min(doc, found.get(key, doc))
    for doc, text in docs:
        words = (text or "").split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            if doc is not None and found[tuple(words[at:at + window])] < doc:
                gone[at:at + window] = [True] * window
        kept = [w for w, g in zip(words, gone) if not g]
        out.append((doc, len(words), len(words) - len(kept), " ".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,seed_words", [(6, 3), (5, 5), (7, 1)])
def test_matches_search_of_all_windows(spark, window, seed_words):
    rng = random.Random(window)
    passages = [[rng.choice("abé") for _ in range(rng.randint(3, 15))] for _ in range(12)]
    docs = [(i, " ".join(sum(rng.choices(passages, k=rng.randint(0, 6)), []))) for i in range(80)]
    docs += [(None, docs[5][1]), (90, None), (91, ""), (92, docs[7][1]), (92, docs[7][1]), (92, docs[8][1]),
             (93, "é " * 5000)]
    rng.shuffle(docs)
    found = remove_repeats(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, start int"),
                           window=window, seed_words=seed_words).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_colliding_hashes_remove_nothing(spark, monkeypatch):
    """With the first hash of every word equal, windows still differ by the second."""
    hashes = substring_dedup.word_hashes

    def colliding(words):
        both = hashes(words).copy()
        both[:, 0] = 7
        return both

    monkeypatch.setattr(substring_dedup, "word_hashes", colliding)
    docs = [(1, "a b c d e f g h"), (2, "x y b c d e z"), (3, "k l m n o p")]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), window=4, seed_words=2).collect()
    assert sorted(map(tuple, found)) == expected(docs, 4)
