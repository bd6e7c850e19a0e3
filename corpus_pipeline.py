"""Turns raw documents into token ids in five stages.

Each stage is ``stage(spark, docs, data_dir) -> DataFrame``; its result is
written and read again as the next stage's documents.  All but the last return
the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm import bpe, corpus, decontaminate, exact_dedup, near_dedup, quality
from ticketlake.llm.stored import stored
from ticketlake.session import new_work_dir
from ticketlake.sources.tables import read_table


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written once with a number of its own for every row, and the name of that new column.

    Ids may be missing or repeated.  The numbers are stored because they could
    differ each time the rows are read.
    """
    taken, key = {c.lower() for c in docs.columns}, "row_key"
    while key in taken:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents"), key


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``keyed`` less the rows whose number ``dropped`` holds, and without the numbers."""
    return keyed.join(dropped, key, "left_anti").drop(key)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Those without a text are scored as empty."""
    score = quality.scorer(corpus.quality_weights(spark, data_dir))
    return docs.where(score(docs["text"]) >= corpus.ACCEPTED_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id, and of several the last row."""
    keyed, key = _with_row_keys(docs)
    ordered = keyed.select(F.struct("doc_id", key).alias("id"), "text")
    copies = exact_dedup.exact_duplicates(ordered, id_col="id").where("not kept")
    return _without(keyed, key, copies.select(f"id.{key}"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, and of several the first row.

    A document without an id stays only where its whole group has none.
    """
    keyed, key = _with_row_keys(docs)
    ordered = keyed.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key).alias("id"), "text")
    copies = near_dedup.near_duplicates(ordered, id_col="id").where("id != component_id")
    return _without(keyed, key, copies.select(f"id.{key}"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage.  Those without a text repeat none."""
    keyed, key = _with_row_keys(docs)
    found = decontaminate.contamination(keyed, read_table(spark, data_dir, "benchmark"), id_col=key)
    return _without(keyed, key, found.where("n_hit > 0").select(key))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; none for those without a text."""
    return docs.select("doc_id", bpe.encoder(corpus.tokenizer_definition())("text").alias("ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        written = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
