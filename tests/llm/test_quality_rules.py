"""Document counts against plain Python, and the learned list on held-out labels."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from replaylens.llm.quality_rules import fit_quality_rules, keep_good_documents, quality_report, quality_verdict

BLANK = re.compile(r"[\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = [w for w in BLANK.split(text) if w]
    runs = Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i: i + 8])] > 1 for k in range(8)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if BLANK.sub("", line):
            again += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed


ODD = [None, "", " \n\n ", "one", "a b c d e f g h " * 3, "x " * 40, "line one\nline one\n\n\nline  one\n line one\nline one",
       "é 😀 | <b>#</b> $5 *&%\x0b\x0c\r\tend", " ".join(f"w{i}" for i in range(50)) + " " + " ".join(f"w{i}" for i in range(20)),
       "word joined still", "a b c d e f g h i a b c d e f g h", "\n".join(["same words here"] * 12)]


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, s string")
    got = quality_verdict(docs, [])
    assert {r.row.doc_id: (r.s.n_words, r.s.word_chars, r.s.n_symbols, r.s.n_dup_lines, r.s.n_repeat_words, r.base_failed)
            for r in got.collect()} == {i: brute_force(t) for i, t in enumerate(ODD)}
    kept = keep_good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(ODD) if not brute_force(t)[-1]}


def test_counts_of_whole_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    for r in quality_report(spark, folder).collect():
        assert tuple(r)[1:7] == brute_force(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_rules_separate_labels_they_were_not_learned_from(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.expr("xxhash64(doc_id, 9) % 4 = 0")
    rules = fit_quality_rules(docs, labels.where(~held_out))
    assert 1 <= len(rules) <= 16
    judged = quality_verdict(docs, rules).select("row.doc_id", "base_failed", "rule").join(labels.where(held_out), "doc_id")
    counts = Counter((r.quality, r.rule is None) for r in judged.collect())
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts[0, True])
    assert counts[1, True] >= 0.98 * (counts[1, False] + counts[1, True])
