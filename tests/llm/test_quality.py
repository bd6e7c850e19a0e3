"""The quality classifier on held-out documents."""

from pyspark.sql import functions as F

from ticketlake.llm import corpus, quality
from ticketlake.sources.tables import read_table


def test_ranks_held_out_documents(spark, sf01):
    scored = corpus.scored_documents(spark, sf01)
    rows = (scored.where("held_out").join(read_table(spark, sf01, "labels"), "doc_id")
            .select("score", "predicted", "quality").collect())
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    ranked = sum(g > b for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.98
    assert sum(r["predicted"] for r in rows if r["quality"] == 1) > 0.99 * len(good)


def test_odd_rows_have_scores(spark):
    docs = spark.createDataFrame([(1, "good words"), (2, "bad !!"), (3, None), (4, ""), (None, "good"),
                                  (1, "good words")], "id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (9, 1), (None, 1), (2, None), (2, 7)], "id long, label int")
    weights = quality.train(docs, labels)
    scores = [r[0] for r in docs.select(quality.scorer(weights)("text")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[2] == scores[3] and scores[0] > scores[1]
    assert [r[0] for r in docs.select(quality.scorer(quality.train(docs, labels.limit(0)))("text")).collect()] == [0.5] * 6
    assert docs.where(F.lit(False)).select(quality.scorer(weights)("text")).count() == 0
