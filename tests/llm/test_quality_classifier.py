"""Quality scores on held-out labels, gradients against differences, and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from replaylens.llm import quality_classifier as Q
from replaylens.llm.words import text_slices


def features(texts):
    _, _, data, offsets = next(text_slices(pa.array(texts), 1 << 30))
    return Q.encode_passages(data, offsets)


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = Q.classifier_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r for r in rows if r.quality == 1], [r for r in rows if r.quality == 0]
    assert len(bad) > 50
    assert sum(r.predicted for r in good) >= 0.99 * len(good)
    assert sum(r.predicted for r in bad) <= 0.1 * len(bad)


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    passages, first, labels = rng.random((9, 6)), np.array([0, 1, 5, 9]), np.array([1.0, 0.0, 1.0])
    model = Q.PassageAttention(np.full(6, 0.5), np.full(6, 0.3))

    def loss():
        p = model.forward(passages, first)[0]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, g in model.gradients(passages, first, labels).items():
        flat = model.weights[name].reshape(-1)
        for i in range(0, len(flat), 7):
            flat[i] += 1e-5
            up = loss()
            flat[i] -= 2e-5
            down = loss()
            flat[i] += 1e-5
            assert abs((up - down) / 2e-5 - g.reshape(-1)[i]) < 1e-6, name


def test_a_text_is_encoded_alike_in_any_company():
    texts = ["", "one", "a b! " * 100, None, "  x\n", "É é " * 64, "last"]
    together, first = features([t or "" for t in texts])
    for i, text in enumerate(texts):
        alone, _ = features([text or ""])
        assert np.array_equal(alone, together[first[i]: first[i + 1]])
    assert np.diff(first).tolist() == [1, 1, 4, 1, 1, 2, 1]


def test_one_bad_passage_decides_and_odd_rows(spark):
    """Texts made up for the test: plain words, and some with a stretch of symbols in the middle."""
    plain = lambda i, n: " ".join(f"{'abcdefgh'[(i * k) % 8]}word" for k in range(n))
    rows = [(i, plain(i, 300) + (" $$$ ###" * 40 if i % 2 else "") + " " + plain(i + 1, 200)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("quality", F.lit("x"))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(100)] + [(300, 1), (None, 0), (101, None)], "doc_id long, quality int")
    model = Q.fit_quality_classifier(docs, labels)
    kept = Q.keep_good_texts(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(0, 200, 2))
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, " \n"), (4, "long " * 400_000)], "doc_id long, text string")
    scores = [r.s for r in odd.select(Q.quality(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    assert odd.where("false").select(Q.quality(F.col("text"), model)).collect() == []
    assert Q.fit_quality_classifier(docs, labels.where("false")) is None and Q.keep_good_texts(odd, None).count() == 5
