"""Languages of held-out documents, short texts and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from replaylens.llm import language_id
from replaylens.llm.language_id import fit_language_model, keep_known_languages, language, language_report


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = language_report(spark, folder).where("held_out").join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 100 and sum(right) >= 0.97 * len(right)
    kept = [not r.rejected for r in rows if any(c.isalpha() for c in r.text)]
    assert sum(kept) >= 0.97 * len(kept)
    assert abs(sum(r.score for r in rows) / len(rows) - sum(right) / len(right)) < 0.05


def test_odd_rows_and_order_of_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    model = fit_language_model(docs, per_language=40)
    texts = [None, "", "12 345 !", "\n", "é", "a", "the thing and the other thing", "der die das und nicht"] + ["word " * 300_000]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, lang int")
    one = {r.lang: tuple(r.f) for r in rows.coalesce(1).select("lang", language(F.col("text"), model).alias("f")).collect()}
    many = {r.lang: tuple(r.f) for r in rows.repartition(7).select("lang", language(F.col("text"), model).alias("f")).collect()}
    assert one == many
    assert all(one[i] == ("und", 0.0, True) for i in range(4))
    assert (one[6][0], one[7][0]) == ("en", "de")
    assert keep_known_languages(rows, model).columns == ["text", "lang"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "text", None), (None, "...", "en")], "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    assert [tuple(r.f) for r in docs.select(language(F.col("text"), model).alias("f")).collect()] == [("und", 0.0, True)] * 3


def test_training_sample_is_small_on_the_driver(spark, monkeypatch):
    """The sample takes fewer bytes than two for each position of its texts, which start two subwords each."""
    seen = []
    monkeypatch.setattr(language_id, "train", lambda examples, languages: seen.extend(examples))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).where("lang is not null")
    fit_language_model(docs)
    size = sum(memoryview(part).nbytes for example in seen for part in example[2:])
    assert len(seen) > 100 and 0 < size < 2 * docs.agg(F.sum(F.octet_length("text"))).first()[0]


def test_packed_subwords_come_back():
    buckets, counts = np.array([0, 1, 700, 65_535]), np.array([1, 300, 2, 70_000])
    found, shares = language_id._unpacked(language_id._packed(buckets, counts))
    assert found.tolist() == buckets.tolist()
    assert shares.tolist() == (counts / counts.sum()).astype(np.float32).tolist()
