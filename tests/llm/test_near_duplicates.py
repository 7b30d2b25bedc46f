"""Near-duplicate groups against a brute-force comparison of all sets."""

import random

import pytest

from replaylens.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return set()
    return {tuple(words[i: i + n]) for i in range(len(words) - n + 1)} or {tuple(words)}


def brute_force(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] < component[b]:
                    component[b] = component[a]
                    changed = True
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def made_up_documents():
    """Edited copies of a few random texts, made up for the test, and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for base in range(6):
        text = [rng.choice(words) for _ in range(rng.choice([30, 80, 200]))]
        for copy in range(40):
            edited = [rng.choice(words) if rng.random() < 0.012 * (copy % 4) else w for w in text]
            rows.append((base * 100 + copy, " ".join(edited)))
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "One\ntwo", "é É", "é é", "a b c d", "a  b\tc d", "  x"]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("shingle", [4, 5])
def test_groups_match_brute_force(spark, shingle):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle).collect()}
    assert got == brute_force(rows, shingle, 80)


def test_repeated_and_null_ids_and_extra_columns(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (None, "a b c d e f", None), (2, "a b c d e f", "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, band string")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == ["doc_id", "text", "band"]
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e f", "x"), (3, None, "z")]


def test_one_row_stays_of_copies_with_repeated_or_no_ids(spark):
    """Rows made up for the test: a batch loaded twice, copies without ids, and one id with two texts."""
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(5, one), (4, one + " end"), (5, one), (4, one + " end"), (None, two), (None, two), (None, two + " end"), (9, three), (9, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = drop_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text[:2]) for r in kept) == [(0, "b0"), (4, "a0"), (9, "c0"), (9, "ot")]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
