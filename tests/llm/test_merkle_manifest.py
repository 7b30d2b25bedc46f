"""Manifest, proofs and changed rows against a plain tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from replaylens.llm import merkle_manifest as M


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root, and for each leaf the digests beside its ancestors."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = k // 8 * 8
            beside[i].append(("".join(nodes[run:k]), "".join(nodes[k + 1: run + 8])))
            at[i] = k // 8
        nodes = [sha("".join(nodes[k: k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], beside


def plain_manifest(rows):
    """Sorted (id, leaf, subroot, root, proof) of rows (id, lang, text)."""
    first = lambda v: (v is not None, v if v is None or isinstance(v, int) else v.encode()) if v is not None else (False,)
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((first(row[0]), leaf(*row), row[0]))
    names = sorted(trees, key=first)
    grown = {name: plain_tree([x[1] for x in sorted(trees[name])]) for name in names}
    root, upper = plain_tree([grown[name][0] for name in names])
    return [(i, h, grown[name][0], root, beside + upper[k]) for k, name in enumerate(names)
            for (_, h, i), beside in zip(sorted(trees[name], key=lambda x: x[:2]), grown[name][1], strict=True)]


def found(docs):
    return [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in M.manifest(docs, ["doc_id", "lang", "text"]).collect()]


def made_up_rows(sizes):
    langs = [None, "", "de", "en", "é", "zh", "A", "b", "c", "d"]
    return [(10 * i + k, lang, f"Text {i} ü") for k, (lang, n) in enumerate(zip(langs, sizes, strict=False)) for i in range(n)]


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 8 ** levels)
    rows = made_up_rows([1, 8, 9, 1100, 513, 64, 65, 2, 7, 577])
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    key = lambda r: r[:2]
    assert sorted(found(docs), key=key) == sorted(plain_manifest(rows), key=key)


def test_null_ids_repeated_rows_and_clashing_names(spark):
    rows = [(None, "en", "x"), (None, "en", None), (1, "en", "x"), (1, "en", "x"), (1, "en", ""), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit(1)).withColumn("leaf", F.lit("x"))
    assert sorted(found(docs), key=str) == sorted(plain_manifest(rows), key=str)
    assert found(docs.where("false")) == []
    one = found(docs.where("lang is null"))
    assert one == [(2, leaf(2, None, None), leaf(2, None, None), leaf(2, None, None), [])]


def test_changed_rows_lead_to_another_root(spark):
    rows = made_up_rows([20, 0, 70])
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    copy = M.digest("doc_id", "lang", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    checked = M.manifest(docs.withColumn("copy", copy), docs.columns, keep=("copy",)).select(
        "doc_id", (M.folded_root(F.col("copy"), F.col("proof")) == F.col("root")).alias("same"), M.proof_digest(F.col("proof")).alias("digest"), "proof").collect()
    assert len(checked) == 90 and all(r.same == (r.doc_id % 3 != 0) for r in checked)
    assert all(r.digest == sha("".join(a + b for a, b in r.proof)) for r in checked)
