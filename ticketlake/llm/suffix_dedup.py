"""Removes every passage of a given length that occurs more than once, by prefix-free parsing.

Texts are bytes.  A rolling hash over eight bytes picks triggers: for every
place where a passage could start, the lowest hash just after it.  Places with
the same trigger form a phrase.  The choice depends on the passage's own bytes
alone, so equal passages lie in phrases with equal triggers wherever they stand.

A phrase together with the bytes its passages reach over is an entry of the
dictionary.  Passages are told apart in corpus order only as far as they can
repeat, by ever smaller groups:

1. phrases whose trigger is followed by the same bytes.  One that is alone
   repeats nothing; where all entries are equal, everything in them repeats;
2. the remaining entries, each once, in blocks of a few places around what
   their passages have in common, with the same two outcomes;
3. the passages themselves, in blocks where entries differ.

Groups are counted before they are shuffled and never gathered, so neither a
passage in a third of all texts nor thousands of copies end up in one task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.stored import discard, stored
from ticketlake.session import ship_with_tasks

TRIGGER_BYTES = 8
BLOCK = 16
BATCH_ROWS = 100_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def phrases(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, end and trigger of every phrase.

    Together the phrases hold every place where a passage of ``length`` bytes
    starts.  A trigger lies at most three quarters of a passage behind it.
    """
    starts, reach = len(text) - length + 1, _reach(length)
    if starts < 1:
        return (np.empty(0, np.int64),) * 3
    words = np.ndarray(len(text) - TRIGGER_BYTES + 1, "<u8", text, strides=(1,))[:starts + reach]
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The place in the lower half finds the first of equal hashes.
    places = np.arange(len(mixed), dtype=np.uint64)
    triggers = (_lowest(mixed >> np.uint64(32) << np.uint64(32) | places, reach + 1) & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(triggers, prepend=-1))
    return first, np.append(first[1:], starts), triggers[first]


def _reach(length: int) -> int:
    return min(length * 3 // 4, length - TRIGGER_BYTES)


class _Rows:
    """Rows of an Arrow result, gathered over many texts of a batch."""

    def __init__(self, batch: pa.RecordBatch, carried: list[str], names: list[str]):
        self.batch, self.carried, self.names = batch, carried, names
        self.origin, self.keys, self.digests, self.numbers = [], [], [], []

    def add(self, row: int, key: int | None, entry: bytes, *numbers: int) -> None:
        from xxhash import xxh3_128_digest

        self.origin.append(row)
        self.keys.append(key)
        self.digests.append(xxh3_128_digest(entry))
        self.numbers.append(numbers)

    def table(self) -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(self.digests), "<i8").reshape(-1, 2)
        numbers = np.array(self.numbers, dtype=np.int32).reshape(len(self.origin), -1)
        carried = [self.batch.column(c).take(pa.array(self.origin, pa.int32())) for c in self.carried]
        keys = [] if "key" not in self.names else [pa.array(np.array(self.keys, dtype=np.uint64).view(np.int64))]
        columns = [*carried, *keys, pa.array(halves[:, 0]), pa.array(halves[:, 1]), *map(pa.array, numbers.T)]
        self.origin, self.keys, self.digests, self.numbers = [], [], [], []
        return pa.RecordBatch.from_arrays(columns, [*self.carried, *self.names])


def _parser(length: int):
    core = length - _reach(length)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            rows = _Rows(batch, ["version"], ["key", "high", "low", "first", "end", "trigger"])
            for i, text in enumerate(batch.column("text")):
                text = text.as_buffer().to_pybytes()
                for first, end, trigger in zip(*(a.tolist() for a in phrases(text, length))):
                    rows.add(i, xxh3_64_intdigest(text[trigger:trigger + core]), text[first:end + length - 1],
                             first, end, trigger)
                if len(rows.origin) >= BATCH_ROWS:
                    yield rows.table()
            if rows.origin:
                yield rows.table()

    return parse


def _cut_entries(length: int):
    """The bytes of dictionary entries, read from the texts that hold them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, version, places in zip(*(batch.column(c) for c in ("text", "version", "places"))):
                text, version = text.as_buffer(), version.as_py()
                for chunk in (places.values[i:i + BATCH_ROWS // 10] for i in range(0, len(places.values), BATCH_ROWS // 10)):
                    found = chunk.to_pylist()
                    yield pa.RecordBatch.from_pydict({
                        "high": chunk.field("high"), "low": chunk.field("low"), "copies": chunk.field("copies"),
                        "first": chunk.field("first"), "trigger": chunk.field("trigger"),
                        "version": pa.array([version] * len(found), pa.binary()),
                        "entry": pa.array([text.slice(p["first"], p["end"] - p["first"] + length - 1).to_pybytes()
                                           for p in found], pa.binary())})

    return cut


def _block_cutter(length: int):
    """Blocks of places at the same distance from the trigger, keyed by what all their passages share."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            rows = _Rows(batch, ["entry_high", "entry_low", "version", "first", "copies"],
                         ["key", "high", "low", "start", "stop"])
            for i, (entry, trigger, first) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("entry", "trigger", "first")))):
                behind, places = trigger - first, len(entry) - length + 1
                for block in range((behind - places + 1) // BLOCK, behind // BLOCK + 1):
                    nearest = behind - block * BLOCK
                    start, stop = max(nearest - BLOCK + 1, 0), min(nearest + 1, places)
                    shared = entry[nearest:nearest - BLOCK + 1 + length]
                    rows.add(i, xxh3_64_intdigest(shared), entry[start:stop + length - 1], start, stop)
                if len(rows.origin) >= BATCH_ROWS:
                    yield rows.table()
            if rows.origin:
                yield rows.table()

    return cut


def _passage_cutter(length: int):
    """Single passages of the blocks that need them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _Rows(batch, ["version", "first", "copies"], ["high", "low", "start"])
            for i, (entry, blocks) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("entry", "blocks")))):
                for block in blocks:
                    for start in range(block["start"], block["stop"]):
                        rows.add(i, None, entry[start:start + length], start)
                if len(rows.origin) >= BATCH_ROWS:
                    yield rows.table()
            if rows.origin:
                yield rows.table()

    return cut


def _with_recurring(rows: DataFrame, copies: Column) -> DataFrame:
    """The stored ``rows`` whose key is found more than once, with whether all entries of the key are ``alike``.

    Fewer than a hundred keys can each hold over a hundredth of all rows.  They
    are broadcast, so that their rows stay spread over all tasks.
    """
    halves = [f(c).alias(f"{f.__name__}_{c}") for c in ("high", "low") for f in (F.min, F.max)]
    keys = stored(rows.groupBy("key").agg(F.sum(copies).alias("times"), F.count(F.lit(1)).alias("rows"), *halves)
                  .where("times > 1").select("key", "rows", F.expr("min_high = max_high AND min_low = max_low").alias("alike")),
                  "recurring-keys")
    many = rows.count() // 100
    frequent, others = keys.where(F.col("rows") > many).drop("rows"), keys.where(F.col("rows") <= many).drop("rows")
    if frequent.isEmpty():
        return rows.join(others, "key")
    frequent = F.broadcast(frequent)
    return rows.join(frequent, "key").unionByName(rows.join(frequent, "key", "left_anti").join(others, "key"))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching byte ranges joined, in order."""
    for batch in batches:
        merged = []
        for ranges in batch.column("ranges").to_pylist():
            out = []
            for r in sorted(ranges, key=lambda r: r["start"]):
                if out and r["start"] <= out[-1]["stop"]:
                    out[-1]["stop"] = max(out[-1]["stop"], r["stop"])
                else:
                    out.append(r)
            merged.append(out)
        yield pa.RecordBatch.from_arrays([batch.column("version"), pa.array(merged, batch.column("ranges").type)],
                                         ["version", "ranges"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, ranges in zip(batch.column("text"), batch.column("removed").to_pylist()):
            text, parts, at = text.as_buffer(), [], 0
            for r in ranges:
                parts.append(text.slice(at, r["start"] - at))
                at = r["stop"]
            kept.append(b"".join([*parts, text.slice(at)]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), batch.column("removed"),
                                          pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """``(version, ranges)``: the bytes to remove from every text that repeats something.

    ``texts`` has ``version``, which identifies a text, and ``text``.
    """
    halves = "high bigint, low bigint"
    parsed = stored(texts.mapInArrow(_parser(length), f"version binary, key bigint, {halves}, first int, end int, trigger int"),
                    "phrases")
    shared = stored(_with_recurring(parsed, F.lit(1)), "shared-phrases")
    discard(parsed)
    differing = shared.where("NOT alike").drop("alike")
    entries = stored(differing.groupBy("high", "low").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("version", "first", "end", "trigger")).alias("at")), "entries")
    repeated = entries.where("copies > 1").select("high", "low")
    whole = shared.where("alike").select("version", "first", "end").unionByName(
        differing.join(repeated, ["high", "low"]).select("version", "first", "end"))

    places = entries.groupBy("at.version").agg(F.collect_list(F.struct(
        "high", "low", "copies", "at.first", "at.end", "at.trigger")).alias("places"))
    dictionary = stored(
        texts.dropDuplicates(["version"]).join(places, "version")
        .mapInArrow(_cut_entries(length), f"{halves}, copies bigint, first int, trigger int, version binary, entry binary"),
        "dictionary")
    blocks = (dictionary.withColumnsRenamed({"high": "entry_high", "low": "entry_low"})
              .mapInArrow(_block_cutter(length), "entry_high bigint, entry_low bigint, version binary, first int, "
                                                 f"copies bigint, key bigint, {halves}, start int, stop int"))
    blocks = stored(blocks, "blocks")
    found = stored(_with_recurring(blocks, F.col("copies")), "shared-blocks")
    discard(blocks)
    undecided = (found.where("NOT alike").groupBy(F.col("entry_high").alias("high"), F.col("entry_low").alias("low"))
                 .agg(F.collect_list(F.struct("start", "stop")).alias("blocks")))
    passages = stored(dictionary.join(undecided, ["high", "low"]).mapInArrow(
        _passage_cutter(length), f"version binary, first int, copies bigint, {halves}, start int"), "passages")
    discard(dictionary)
    again = passages.groupBy("high", "low").agg(F.sum("copies").alias("times")).where("times > 1")
    single = passages.where("copies = 1").join(again, ["high", "low"]).withColumn("stop", F.col("start") + 1)

    parts = found.where("alike AND copies = 1").select("version", "first", "start", "stop").unionByName(
        single.select("version", "first", "start", "stop"))
    covered = whole.unionByName(parts.select("version", (F.col("first") + F.col("start")).alias("first"),
                                             (F.col("first") + F.col("stop")).alias("end"))).distinct()
    ranges = covered.groupBy("version").agg(F.collect_list(F.struct(
        F.col("first").alias("start"), (F.col("end") + length - 1).alias("stop"))).alias("ranges"))
    return stored(ranges.mapInArrow(_merge, ranges.schema), "repeated-ranges")


def remove_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, removed, kept)`` per row of ``docs``.

    Every byte inside a passage of ``length`` bytes that also starts at another
    place, in any row or the same one, is removed; passages may overlap.
    ``removed`` lists the byte ranges and ``kept`` holds the other bytes, which
    can end inside a character.  Null texts are empty, repeated rows are copies
    of each other, ids may be null or repeated, and other columns are ignored.
    Texts may have up to two billion bytes.  ``length`` is 16 at least.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), F.unhex(F.md5(text)).alias("version"))
    ranges = repeated_ranges(rows.select("version", "text"), length)
    cut = rows.join(ranges, "version", "left").select(
        "id", "text", F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.coalesce("ranges", F.array().cast(ranges.schema["ranges"].dataType)).alias("removed"))
    removed = cut.schema["removed"].dataType.simpleString()
    return cut.mapInArrow(_remove, f"id {cut.schema['id'].dataType.simpleString()}, n_bytes bigint, removed {removed}, "
                                   "kept binary").withColumnRenamed("id", id_col)


ship_with_tasks(sys.modules[__name__])
