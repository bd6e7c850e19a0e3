"""Exact duplicates through an extendible-hash index on shared files.

Texts are hashed to 64-bit keys, and the leading bits of a key choose its
bucket.  The directory starts with one bucket and doubles wherever a bucket
holds too many entries, so every bucket stays small however many texts there
are.  Equal texts are combined by comparing their bytes; different texts with
the same key become a chain of entries under it.  The index is written to the
shared folder, one file per bucket, each by the task that owns the bucket's
range of keys, and every document is then looked up in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlake.session import new_work_dir

# The directory has at most 2 ** MAX_DEPTH slots, which bounds what the driver holds.
MAX_DEPTH = 12
BUCKET_ENTRIES = 1_000_000


def split_buckets(slot_entries: dict[int, int], most: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of every directory slot, numbered in key order.

    A bucket with more than ``most`` entries is split in two by the next bit,
    down to single slots.
    """
    buckets, waiting = [], [(0, 1 << max_depth)]
    while waiting:
        start, end = waiting.pop()
        if end - start > 1 and sum(slot_entries.get(s, 0) for s in range(start, end)) > most:
            middle = (start + end) // 2
            waiting += [(middle, end), (start, middle)]
        else:
            buckets.append((start, end))
    return [number for number, (start, end) in enumerate(buckets) for _ in range(start, end)]


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def build_index(texts: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``texts(id, text, key)`` and return it.

    One entry per distinct text: its key, digest, largest id and number of
    rows.  Copies are combined before the shuffle.
    """
    spark = texts.sparkSession
    entries = (texts.groupBy("key", "text")
               .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    combined = new_work_dir(spark, "text-entries")
    entries.write.parquet(combined)
    entries = spark.read.parquet(combined)
    counts = {r["slot"]: r["count"] for r in
              entries.groupBy(_slot(F.col("key")).alias("slot")).count().collect()}
    directory = split_buckets(counts, bucket_entries)
    index = new_work_dir(spark, "text-index")
    (entries.withColumn("bucket", F.element_at(F.lit(directory), _slot(F.col("key")) + 1))
     .repartition(directory[-1] + 1, "bucket").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(index))
    return spark.read.schema(T.StructType([*entries.schema, T.StructField("bucket", T.IntegerType())])).parquet(index)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     key: Callable[[Column], Column] = F.xxhash64,
                     bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Of equal texts the largest id stays.  Null texts count as empty.  Rows with
    the same id and text stay or go together.  A row without an id stays only
    where no equal text has one.  ``key`` hashes a text to 64 bits; collisions
    cost time, never correctness.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), key(text).alias("key"))
    index = build_index(texts, bucket_entries)
    return (texts.select("id", "key", F.sha2("text", 256).alias("text_sha256"))
            .join(index.drop("bucket"), ["key", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
