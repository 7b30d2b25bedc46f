"""Hard negatives against a plain search over all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from replaylens.llm import hard_negatives as H

SCHEMA = "id long, label int, vector array<float>"


def plain_search(rows, is_anchor):
    whole = {}
    for i, label, vector in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        whole[i] = min(whole.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1], strict=False))
    out = []
    for a in filter(is_anchor, whole):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, positive in [x for x in ranked if whole[x[1]][0] == whole[a][0]][:5]:
            fit = [x for x in ranked if whole[x[1]][0] != whole[a][0] and -50 * p <= -100 * x[0] <= -95 * p][:3]
            out += [(a, positive, k, n, -p, -s) for k, (s, n) in enumerate(fit, 1)]
    return sorted(out)


def made_up_vectors(n, seed=3):
    """Vectors around a few directions, with copies, short and zero vectors; components are exact in 32 bits."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.4) for _ in range(6)] for _ in range(5)]
    part = lambda x: round(x * 1024) / 1024
    rows = [(i, rng.choice([0, 0, 1, 2]), [part(x + rng.gauss(0, 0.2)) for x in centres[i % 5]]) for i in range(n)]
    rows += [(n + i, i % 3, rows[0][2]) for i in range(40)]
    return rows + [(n + 50, 1, [0.0] * 6), (n + 55, 2, [0.5, 0.25]), (n + 56, 1, [])]


@pytest.mark.parametrize("members", [8, 512])
def test_equals_a_plain_search(spark, monkeypatch, members):
    monkeypatch.setattr(H, "MEMBERS", members)
    monkeypatch.setattr(H, "GROUPS", 3)
    monkeypatch.setattr(H, "PARTS", 3)
    rows = made_up_vectors(300)
    found = H.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = sorted(map(tuple, found.collect()))
    assert got == plain_search(rows, lambda i: i % 5 == 0) and len(got) > 300


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, 1, [1.0, 0.5]), (0, 1, [1.0, 0.5]), (0, 2, [9.0, 9.0]), (1, 1, [0.9, 0.5]), (2, 2, [0.7, 0.2]), (3, None, [1.0, 1.0]), (4, 2, None),
            (6, 2, [1.0, None]), (7, 2, [nan, 1.0]), (8, 2, [inf, 1.0]), (None, 2, [0.7, 0.2]), (9, 2, [0.7, 0.2])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("x"))
    assert sorted(map(tuple, H.hard_negatives(docs, F.col("id") == 0).collect())) == plain_search(rows, lambda i: i == 0) != []


def test_no_rows_no_anchors_and_no_other_label(spark):
    one = spark.createDataFrame([(0, 1, [1.0]), (1, 1, [1.0])], SCHEMA)
    for rows, anchor in ((one.where("false"), F.lit(True)), (one, F.lit(False)), (one, F.lit(True)), (one.where("id = 0"), F.lit(True))):
        found = H.hard_negatives(rows, anchor)
        assert found.collect() == [] and found.columns[0] == "anchor_id"
