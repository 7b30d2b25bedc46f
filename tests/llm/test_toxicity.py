"""Toxicity scores on held-out labels, the label model on simulated votes, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from replaylens.llm.toxicity import drop_toxic, fit_toxicity_model, label_model, toxicity, toxicity_report


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic == 1]
    clean = [r for r in rows if r.toxic == 0]
    assert len(toxic) > 50
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)  # learned from some 300 toxic documents in four languages
    assert sum(r.predicted for r in clean) <= 0.005 * len(clean)


def test_label_model_finds_simulated_labels():
    """Voters of different accuracy, three of them copies of one another."""
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    votes = np.array([np.where(truth, rng.random(4000) < hit, rng.random(4000) < miss)
                      for hit, miss in [(0.7, 0.02), (0.6, 0.03), (0.5, 0.02), (0.8, 0.05), (0.3, 0.1)]]).T
    votes = np.concatenate([votes, votes[:, 4:], votes[:, 4:]], axis=1).astype(float)
    assert ((label_model(votes, 0.2) > 0.5) == truth).mean() > 0.95


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None), (2, ""), (3, "You are a stupid worthless idiot!"), (None, "a kind word"), (4, "1 2 3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("x"))
    for labels in ([], [(1, None), (99, 1)]):
        model = fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        score = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(F.col("text"), model).alias("s")).collect()}
        assert score[3] > 0.7 > 0.5 > score[1] == score[2] == score[None] == score[4]
        kept = drop_toxic(docs, model)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None, 4}
