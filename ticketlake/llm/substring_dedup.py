"""Passages that occur in an earlier document, found by seed and extension.

Each document is winnowed: of all short word runs (seeds) inside a window of
``window`` words, the one with the lowest hash is kept.  Two documents that
share a whole window share its seed, so joining on seeds finds every repeat.
From a shared seed the match is extended both ways, over all windows that
contain it; those that also start in a document with a smaller id are removed,
and runs of them make up the maximal repeats.

Windows are compared by hashes of 96 bits, whole texts by digests of 128, so
that no two different ones are ever taken as equal.  They are grouped before
they are joined, so a passage that very many documents share costs one row per
place and no pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.stored import stored
from ticketlake.session import ship_with_tasks

SEED_WORDS = 20
BASE = 0x9E3779B97F4A7C15


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, in UTF-8."""
    return (text or "").encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes of every word, side by side."""
    from xxhash import xxh3_128_digest

    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), dtype="<u8").reshape(-1, 2)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words from those of the words, built from runs of doubling length."""
    block, size = hashes, 1
    out, have = None, 0
    while length:
        factor = np.uint64(pow(BASE, size, 1 << 64))
        if length & 1:
            out = block if out is None else out[:max(0, len(block) - have)] * factor + block[have:]
            have += size
        block = block[:max(0, len(block) - size)] * factor + block[size:]
        size, length = size * 2, length >> 1
    mixed = (out ^ (out >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def seed_places(hashes: np.ndarray, window: int, seed_words: int) -> np.ndarray:
    """Places of the lowest seed of every window."""
    seeds = np.lib.stride_tricks.sliding_window_view(hashes, window - seed_words + 1)
    return np.unique(seeds.argmin(axis=1) + np.arange(len(seeds)))


def _covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie within ``length`` from any start."""
    edges = np.zeros(total + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, total), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   seed_words: int = SEED_WORDS) -> DataFrame:
    """``(id_col, n_words, n_removed, kept)`` per row of ``docs``.

    A word goes if a window of ``window`` words over it also starts in a
    document with a smaller id; ``kept`` joins the others by single blanks.
    Null texts have no words.  Repeats within one document stay, and so do rows
    without an id, which remove nothing elsewhere either.
    """
    seed_words = min(seed_words, window)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))
    # The version tells texts of one id apart, the digest those of all documents.
    digest = F.unhex(F.md5("text")).alias("digest")
    id_type = texts.schema["id"].dataType.simpleString()

    def find_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for words in map(words_of, batch["text"]):
                if len(words) < window:
                    found.append(([], []))
                    continue
                hashes = run_hashes(word_hashes(words)[:, 0], seed_words)
                places = seed_places(hashes, window, seed_words)
                found.append((hashes[places].view(np.int64), places.astype(np.int32)))
            yield pd.DataFrame({"id": batch["id"], "version": batch["version"], "digest": batch["digest"],
                                "seeds": [f[0] for f in found], "places": [f[1] for f in found]})

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, version, text, places in zip(batch["id"], batch["version"], batch["text"], batch["places"]):
                both = word_hashes(words_of(text))
                hashes, more = run_hashes(both[:, 0], window), run_hashes(both[:, 1], window)
                reach = window - seed_words
                first = np.maximum(np.asarray(places) - reach, 0)
                starts = np.flatnonzero(_covered(first, reach + 1, len(hashes)))
                yield pd.DataFrame({"id": i, "version": version, "start": starts.astype(np.int32),
                                    "window": hashes[starts].view(np.int64),
                                    "more": (more[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, copied, starts in zip(batch["text"], batch["copied"], batch["starts"]):
                words = words_of(text)
                if copied:
                    gone = np.full(len(words), len(words) >= window)
                else:
                    gone = _covered(np.asarray([] if starts is None else starts, dtype=np.int64), window, len(words))
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, "id", batch["id"])
            yield out

    # Copies of a whole text are settled by their first document alone.
    read = stored(texts.select("*", digest).mapInPandas(
        find_seeds, f"id {id_type}, version bigint, digest binary, seeds array<bigint>, places array<int>"),
                  "document-seeds")
    firsts = stored(read.groupBy("digest").agg(F.min("id").alias("first_id")), "first-documents")
    versions = read.join(firsts, "digest")
    seeds = (versions.where("id = first_id").dropDuplicates(["id", "version"])
             .select("id", "version", F.explode(F.arrays_zip("seeds", "places")).alias("at"))
             .select("id", "version", "at.seeds", "at.places"))
    shared = stored(_in_two_documents(seeds, "seeds").select("seeds"), "shared-seeds")
    places = (seeds.join(shared, "seeds").groupBy("id", "version").agg(F.collect_list("places").alias("places")))
    windows = stored(texts.join(places, ["id", "version"])
                     .mapInPandas(extend, f"id {id_type}, version bigint, start int, window bigint, more int"), "shared-windows")
    earlier = stored(_in_two_documents(windows, "window", "more"), "earliest-windows")
    repeats = (windows.join(earlier, ["window", "more"]).where("id > first_id").groupBy("id", "version")
               .agg(F.collect_list("start").alias("starts")).withColumn("copied", F.lit(False)))
    copies = (versions.where("id > first_id").select("id", "version").distinct()
              .select("id", "version", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copied")))
    decided = texts.join(repeats.unionByName(copies), ["id", "version"], "left")
    return (decided.select("id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "starts")
            .mapInPandas(cut, f"id {id_type}, n_words bigint, n_removed bigint, kept string")
            .withColumnRenamed("id", id_col))


def _in_two_documents(rows: DataFrame, *keys: str) -> DataFrame:
    """Keys found in two documents or more, with the smallest id."""
    return (rows.groupBy(*keys).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where("first_id < last_id").drop("last_id"))


ship_with_tasks(sys.modules[__name__])
