"""Benchmark overlap against a search for every window of every item."""

import random
import re

import pytest

from replaylens.llm.decontamination import contamination, drop_contaminated, remove_contaminated_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        gram = words_of(passage)
        size = min(window, len(gram))
        for start in range(len(gram) - size + 1) if gram else []:
            for i in range(len(words) - size + 1):
                if words[i: i + size] == gram[start: start + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit)


def made_up_tables():
    """Test items and documents that quote them in part; made up for the test."""
    rng = random.Random(2)
    word = lambda: rng.choice(["alpha", "Beta", "gamma", "d3lta", "élan", "É", "x"])
    items = [(i, " ".join(word() for _ in range(rng.randint(5, 25)))) for i in range(12)]
    items += [(20, None), (21, "..."), (22, "unique-short!"), (3, items[0][1])]
    docs = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 30))]
        if i % 3 == 0:
            text += items[i % 12][1].upper().split()[rng.randint(0, 3):] + ["tail"]
        docs.append((i, rng.choice([" ", ", ", "--"]).join(text)))
    return docs + [(100, None), (101, ""), (102, "!?"), (103, "«Unique» short"), (104, "unique short; unique short")], items


@pytest.mark.parametrize("shipped", [200_000, 0])
def test_hits_match_brute_force(spark, shipped):
    docs, items = made_up_tables()
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string"), 10, shipped)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == {i: brute_force(t, items, 10) for i, t in docs}


def test_removed_spans_and_documents(spark):
    docs = [(1, "(Keep) this; ALPHA beta-gamma. And this!", "k"), (None, "alpha beta gamma", None), (3, "clean  text", "k"),
            (3, "alpha, beta, gamma", "k"), (4, None, "k")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, key string").select("key", "text", "doc_id")
    items = spark.createDataFrame([(1, "Alpha beta gamma")], "item_id long, text string")
    cut = remove_contaminated_spans(frame, items)
    assert cut.columns == frame.columns
    assert sorted(map(str, cut.collect())) == sorted(map(str, spark.createDataFrame(
        [("k", "(Keep) this; And this!", 1), (None, "", None), ("k", "clean  text", 3), ("k", "", 3), ("k", None, 4)],
        "key string, text string, doc_id long").collect()))
    assert sorted(r.text or "" for r in drop_contaminated(frame, items).collect()) == ["", "clean  text"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 2, 0, [], False)]
    assert contamination(docs.where("false"), none).collect() == []
