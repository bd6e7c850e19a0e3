"""Near-duplicate documents: SimHash fingerprints matched by meeting in the middle.

Two fingerprints within ``max_bits`` of each other have a middle point: a
variant at most half that distance from the one and the rest from the other.
Every fingerprint therefore emits its variants, one shuffle brings equal
variants together, and all that meet at one point are linked to one of them.
No pairs are listed, so a dense group costs as much as its members.

For an odd distance the farther half has thousands of variants.  A first,
cheaper pass over variants with a part of the bits blanked out finds the few
fingerprints that can have a neighbour at all; only those emit them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.llm.components import connected_components
from ticketlake.session import checkpointed, ship_with_tasks

BITS = 64
SEED = 42
# Parts of the fingerprint that the first pass blanks out in turn.
PARTS = 4


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint of the lower-cased word shingles of ``text``, as a signed integer.

    A bit is set if it is set in over half the shingles' hashes.  Fewer words
    than a shingle count as one; a text without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    last = max(0, len(words) - shingle_words)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts[:last + 1].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist())],
                      dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8),
                                axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` for every row of ``docs``."""

    @F.pandas_udf(T.LongType())
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(text, shingle_words) for text in batch], dtype="int64")

    return docs.select(id_col, fingerprint(text_col).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def _spread(fingerprints: DataFrame) -> DataFrame:
    """Dealt over all tasks, since each row is about to become many."""
    width = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.repartition(width, "fingerprint")


def _with_possible_neighbours(distinct: DataFrame, half: int) -> DataFrame:
    """Fingerprints that meet another one once a part of the bits is blanked out.

    Of an odd number of differing bits, at least one lies in some part; the
    others, outside of it, are within half the distance on either side.
    """
    size = BITS // PARTS
    variants = []
    for part in range(PARTS):
        blank = range(part * size, (part + 1) * size)
        keep = _signed(~sum(1 << b for b in blank) & ((1 << BITS) - 1))
        rest = [b for b in range(BITS) if b not in blank]
        variants += [(keep, _signed(flip)) for flip in _flips(rest, half)]
    masks = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("keep"),
                                         F.lit(f).cast("long").alias("flip")) for k, f in variants]))
    met = (_spread(distinct).select("fingerprint", masks.alias("mask"))
           .select("fingerprint", F.col("fingerprint").bitwiseAND(F.col("mask.keep"))
                   .bitwiseXOR(F.col("mask.flip")).alias("variant")))
    side_by_side = Window.partitionBy("variant").orderBy("fingerprint")
    return (met.select("fingerprint",
                       F.lag("fingerprint").over(side_by_side).alias("before"),
                       F.lead("fingerprint").over(side_by_side).alias("after"))
            .where("before is not null or after is not null").select("fingerprint").distinct())


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``max_bits`` apart.

    Whatever lies within the farther half of a point is linked to the lowest
    fingerprint within its nearer half, and the distance is checked once more.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    if far > near:
        distinct = checkpointed(_with_possible_neighbours(distinct, near))
    masks = F.explode(F.lit([_signed(m) for m in _flips(list(range(BITS)), far)]).cast("array<bigint>"))
    points = (_spread(distinct).select("fingerprint", masks.alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"),
                      (F.bit_count("flip") <= near).alias("is_near")))
    hub = F.min(F.when(F.col("is_near"), F.col("fingerprint"))).over(Window.partitionBy("point"))
    return (points.select("fingerprint", hub.alias("hub"))
            .where((F.col("hub") != F.col("fingerprint"))
                   & (F.bit_count(F.col("hub").bitwiseXOR(F.col("fingerprint"))) <= max_bits))
            .distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    at most ``max_bits`` apart, the row's own included.  Null texts count as
    empty, and all texts without words share fingerprint zero.  Rows without an
    id belong to a group like any other, but never name it; a group of such
    rows alone has no name.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, id_col, text_col)
                          .withColumnRenamed(id_col, "id"))
    firsts = checkpointed(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    groups = (firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    names = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


ship_with_tasks(sys.modules[__name__])
