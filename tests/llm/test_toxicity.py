"""The toxicity classifier on held-out texts and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skypulse.llm import jobs, toxicity
from skypulse.session import read_table


def test_held_out_texts_are_told_apart(spark, sf_small):
    folder = os.path.join(os.path.dirname(sf_small), "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    toxic, rank = scored.toxic == 1, scored.score.rank()
    n, m = toxic.sum(), (~toxic).sum()
    assert (rank[toxic].sum() - n * (n + 1) / 2) / (n * m) > 0.85
    assert toxic[scored.predicted == 1].mean() > 0.9


def test_odd_rows(spark):
    """Made-up texts: nulls, repeats, clashing columns and a very long text."""
    rows = [(i, f"bad word{i % 5} x" if i % 2 else f"fine word{i % 5} y", "en", 0) for i in range(200)]
    rows += [(900, None, None, 1), (901, "", "fr", 1), (901, "", "fr", 1), (None, "fine " * 200_000, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    net = toxicity.train(docs.where("doc_id < 200"), labels.where("doc_id < 200"), lang_col="lang")
    kept = toxicity.remove_toxic(docs, net).collect()
    assert {r.doc_id for r in kept if r.doc_id is not None and r.doc_id < 200} == set(range(0, 200, 2))
    assert toxicity.remove_toxic(docs.limit(0), net).count() == 0
    blank = toxicity.train(docs, labels.limit(0))
    assert toxicity.remove_toxic(docs, blank).count() == len(rows)


def test_thresholds_follow_the_share_of_all_labels(spark):
    """Made-up texts: "unclear" is toxic in one text of eleven, but in most of a sample that is half toxic."""
    kinds = [("bad", 1)] * 200 + [("unclear", 1)] * 200 + [("unclear", 0)] * 2000 + [("fine", 0)] * 8000
    docs = spark.createDataFrame([(i, f"{word} word{i % 7}", "en", toxic) for i, (word, toxic) in enumerate(kinds)],
                                 "doc_id long, text string, lang string, toxic int")
    net = toxicity.train(docs, docs.select("doc_id", "toxic"), lang_col="lang", training_texts=800)
    kept = {r.doc_id for r in toxicity.remove_toxic(docs, net).select("doc_id").collect()}
    assert kept == set(range(200, len(kinds)))
