"""Stages over documents whose ids are missing or repeated; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline


def text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400))


def left(spark, stage, docs, data_dir=None):
    given = spark.createDataFrame(docs, "doc_id long, text string")
    found = stage(spark, given, data_dir)
    assert found.columns == given.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=lambda r: (r[0] is None, r))


@pytest.fixture
def benchmark_dir(spark, scratch):
    items = spark.createDataFrame([("a", " ".join(text(1).split()[100:120]))], "item_id string, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_dropped_documents_take_no_others_with_their_id_along(spark, benchmark_dir):
    alone = [(7, text(2)), (None, text(3)), (None, text(4))]
    near = text(1)[:-1] + "x"
    assert left(spark, corpus_pipeline.drop_exact_copies, [(7, text(1)), (None, text(1)), (8, text(1)), *alone]) == sorted(
        [(8, text(1)), *alone], key=lambda r: (r[0] is None, r))
    assert left(spark, corpus_pipeline.drop_near_copies, [(7, near), (None, near), (6, text(1)), *alone]) == sorted(
        [(6, text(1)), *alone], key=lambda r: (r[0] is None, r))
    assert left(spark, corpus_pipeline.drop_contaminated, [(7, text(1)), (None, text(1)), *alone], benchmark_dir) == sorted(
        alone, key=lambda r: (r[0] is None, r))


def test_one_row_of_each_group_stays_when_rows_repeat(spark):
    near = text(1)[:-1] + "x"
    rows = [(1, text(1)), (2, text(2)), (None, text(3))]
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert left(spark, stage, rows * 3) == rows
    assert left(spark, corpus_pipeline.drop_near_copies, [(5, near), (5, text(1)), (5, near), (None, near)]) in (
        [(5, near)], [(5, text(1))])


def test_stages_keep_all_columns_and_take_empty_tables(spark, odd):
    """Columns may have the names that the operators use inside."""
    given = spark.createDataFrame([(1, text(1), "a", 5, 0.5), (2, None, "b", 6, None), (3, "", None, 7, 1.0)],
                                  "doc_id long, text string, Row_Key string, id int, score double")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, given, odd)
        assert found.columns == given.columns and found.exceptAll(given).isEmpty()
        assert stage(spark, given.limit(0), odd).count() == 0
    encode = corpus_pipeline.STAGES[-1][1]
    lengths = {r["doc_id"]: len(r["ids"]) for r in encode(spark, given, odd).collect()}
    assert lengths[1] > 400 and lengths[2] == lengths[3] == 0
    assert encode(spark, given.limit(0), odd).count() == 0


def test_poor_documents_go(spark, odd):
    """Of the labelled documents that were not learnt from, most good ones stay and most poor ones go."""
    from pyspark.sql import functions as F

    from ticketlake.llm.corpus import held_out

    docs = spark.read.parquet(f"{odd}/documents.parquet").where(held_out(F.col("doc_id")))
    labels = spark.read.parquet(f"{odd}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    kept = corpus_pipeline.keep_good_quality(spark, docs, odd).select("doc_id", F.lit(1).alias("stays")).distinct()
    shares = {r[0]: r[1] for r in docs.join(labels, "doc_id").join(kept, "doc_id", "left").where("quality is not null")
              .groupBy("quality").agg(F.avg(F.coalesce("stays", F.lit(0)))).collect()}
    assert shares[1] > 0.9 > 0.5 > shares[0]
