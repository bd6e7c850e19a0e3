"""The corpus operators over the tables of a data folder.

Every job is ``job(spark, data_dir) -> DataFrame`` over ``documents``,
``benchmark`` and ``labels``, with one row per document, or over ``embeddings``
with one row per vector.  ``formatted_conversations`` and
``repaired_conversations`` take the turns themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlake.llm import (bpe, chat_format, clustering, conversation_repair, decontaminate, exact_dedup, line_dedup,
                            near_dedup, quality, secret_scan, sharding, substring_dedup, suffix_dedup)
from ticketlake.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
ACCEPTED_SCORE = 0.3
# Ordinary long strings in a corpus for each random one.
SECRET_RARITY = 1_000_000


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of its equal texts that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and the items they repeat."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    coded = bpe.round_trip(tokenizer_definition())("text")
    return read_table(spark, data_dir, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, whose label is never learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_weights(spark: SparkSession, data_dir: str):
    """Weights learnt from the quality labels of documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = (read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return quality.train(docs, labels)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    score = quality.scorer(quality_weights(spark, data_dir))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document: known forms and strings that look random."""
    docs = read_table(spark, data_dir, "documents")
    weights = secret_scan.train(secret_scan.random_strings(spark).unionByName(secret_scan.identifiers(docs))
                                .unionByName(secret_scan.numbered_names(spark)))
    found = secret_scan.find_secrets(docs, weights, rarity=SECRET_RARITY)
    counts = [secret_scan.count_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in secret_scan.KNOWN]
    return found.select("doc_id", *counts,
                        F.sha2(secret_scan.span_list(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.array_sort(F.concat("known", "random"))).alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, taken from the formatted text itself."""
    read = (chat_format.format_conversations(turns)
            .select("conv_id", "in_order", F.length("text").cast("long").alias("formatted_chars"),
                    chat_format.read_turns(F.col("text")).alias("turns"),
                    chat_format.learnt_text(F.col("segments")).alias("learnt")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars", "in_order")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards whose numbers of documents differ by one at most."""
    rows = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the 50-word passages that an earlier one holds."""
    kept = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the 200-byte passages that occur at another place as well."""
    kept = suffix_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_with_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier one, small differences included."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest centroid of every embedding, with sums of squared distances and the centroid's digest."""
    found = clustering.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = spark.createDataFrame([(k, ",".join(map(str, c))) for k, c in enumerate(found.centroids)],
                                    "cluster int, components string")
    inertia = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = (inertia.join(digests, "cluster")
                   .select("cluster", "cluster_inertia",
                           F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
                           F.sha2("components", 256).alias("centroid_sha256")))
    # One row per centroid.
    return found.vectors.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation named in ``conversations``.

    One that has no turns left gets zeros, no edits and the digest of nothing.
    """
    report = conversation_repair.summarize_repairs(conversation_repair.repair_conversations(turns))
    ids = conversations.select("conv_id").distinct()
    return (ids.join(report, F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in conversation_repair.COUNTS],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
