"""Near-duplicate documents against a comparison of all pairs."""

import random

import pytest
import xxhash

from ticketlake.llm import near_dedup
from ticketlake.llm.components import connected_components


def brute_simhash(text, size=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", ["", None, " \t\n", "One", "one two", "A b\x0bc  D e É é", "x " * 5000])
def test_fingerprint_of_odd_texts(text):
    assert near_dedup.simhash(text, 3) % 2**64 == brute_simhash(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:20]:
        for _ in range(6):
            flips = rng.sample(range(64), rng.randint(1, 4))
            start ^= sum(1 << b for b in flips)
            prints.add(start)
    prints = {p - 2**64 if p >= 2**63 else p for p in prints}
    links = near_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"),
                                         max_bits)
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = brute_roots(prints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits)
    assert {p: found.get(p, p) for p in prints} == expected


def test_long_chains_end_at_their_lowest_node(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 499), (None, 3), (7, None), (9, 9)]
    found = {r["node"]: r["root"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 500: 499}


def test_null_repeated_and_empty_rows(spark):
    rows = [(5, None, "x"), (3, "", "x"), (None, "  ", "x"), (8, "the same words here", "x"),
            (8, "the same words here", "x"), (9, "The SAME words here", None), (None, "on its own", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = near_dedup.near_duplicates(docs).collect()
    assert sorted(((r["doc_id"] or -1, r["component_id"]) for r in found), key=str) == sorted(
        [(5, 3), (3, 3), (-1, 3), (8, 8), (8, 8), (9, 8), (-1, None)], key=str)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0
