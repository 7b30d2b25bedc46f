"""Repeated passages against a count of every window, and the index against plain search."""

import random
from collections import Counter

import numpy as np
import pytest

from replaylens.llm import repeated_passages as RP
from replaylens.llm.fm_index import FMIndex
from replaylens.llm.repeated_passages import passages_removed, remove_repeated_passages


def words_of(text):
    for blank in "\t\n\x0b\x0c\r":
        text = (text or "").replace(blank, " ")
    return [w for w in (text or "").split(" ") if w]


def brute_force(texts, window):
    split = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i: i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i: i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def made_up_texts(seed, window):
    """Texts that share passages, repeat lines and differ in single words; made up for the test."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "ß", "w1,"]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared = [fresh(rng.randint(window - 2, 4 * window)) for _ in range(8)]
    line = fresh(3)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = list(rng.choice(shared)) if rng.random() < 0.5 else fresh(rng.randint(1, 2 * window))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = rng.choice(vocabulary)
            words += part
        texts.append(" ".join(words))
    texts += [" ".join(line * 40), "\n".join([" ".join(line)] * 9), texts[0], texts[0], None, "", "  \n ", "one", "  lead\t\ttail  "]
    return texts


@pytest.mark.parametrize(("window", "crowd"), [(12, 4096), (12, 3), (35, 4096), (5, 4096)])
def test_removal_matches_counting_every_window(spark, monkeypatch, window, crowd):
    monkeypatch.setattr(RP, "CROWD", crowd)
    texts = made_up_texts(window, window)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.row.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in passages_removed(docs, window).collect()}
    assert got == dict(enumerate(brute_force(texts, window)))


def test_no_group_outgrows_an_index(spark, monkeypatch):
    """Texts made up for the test share a phrase shorter than a window, with other words around it; some share more."""
    search = RP._search_shard

    def bounded(window):
        def run(batches):
            held = list(batches)
            sizes = Counter(key for batch in held for key in batch.column("key").to_pylist())
            assert max(sizes.values(), default=0) <= 50
            return search(window)(iter(held))
        return run

    monkeypatch.setattr(RP, "CROWD", 50)
    monkeypatch.setattr(RP, "_search_shard", bounded)
    rng = random.Random(1)
    phrase = [f"p{i}" for i in range(30)]
    around = lambda: [f"w{rng.randrange(10**6)}" for _ in range(40)]
    texts = [" ".join(around() + phrase + around()) for _ in range(300)]
    texts += [" ".join(around() + texts[i].split()[30:80] + around()) for i in range(20)]
    got = {r.row.doc_id: (r.n_words, r.n_removed, words_of(r.text))
           for r in passages_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 35).collect()}
    assert got == dict(enumerate(brute_force(texts, 35)))


def test_repeated_ids_nulls_and_clashing_columns(spark):
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(None, f"a {passage} b", 1), (None, "other", 2), (7, f"{passage}\nc", None), (7, "kept   as\tis ", 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int").select("row", "text", "doc_id")
    got = remove_repeated_passages(docs, 12)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "a b", None), (2, "other", None), (None, "c", 7), (4, "kept   as\tis ", 7), (5, None, 8)], key=str)


def test_empty_table(spark):
    assert passages_removed(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_backward_search_counts_like_plain_search():
    rng = np.random.default_rng(3)
    sequences = [rng.integers(1, 5, rng.integers(1, 30)) for _ in range(25)]
    weights = rng.integers(1, 4, 25)
    index = FMIndex(np.concatenate(sequences), np.array([len(s) for s in sequences]), weights)
    for _ in range(200):
        pattern = rng.integers(1, 5, rng.integers(1, 6))
        low, high = np.array([0]), np.array([index.size])
        for word in pattern[::-1]:
            low, high = index.extend(np.array([word]), low, high)
        places = sum(int(w) for s, w in zip(sequences, weights) for i in range(len(s) - len(pattern) + 1)
                     if (s[i: i + len(pattern)] == pattern).all())
        assert index.weight[high[0]] - index.weight[low[0]] == places
