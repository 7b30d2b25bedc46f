"""Best segmentations against a plain Viterbi, and exact round trips."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from replaylens.llm.unigram import SLICE, DoubleArrayTrie, UnigramModel, decode, encode, load_model
from replaylens.llm.words import text_slices

ODD = [None, "", " ", "  two  spaces ", "a", "\n", "line\nbreak \n\n end", "▁mark▁ inside", "é😀漢字 \x00\t", "x" * 3000, "Hello world. " * 50, "ÿ\u0301 \u2028"]


def small_model():
    """Random pieces with random scores, made up for the test."""
    rng = random.Random(4)
    pieces = [("<unk>", 0.0, "other")] + [(f"<0x{b:02X}>", 0.0, "byte") for b in range(256)]
    names = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 5))) for _ in range(60)} - {"c"}
    names |= {"▁" + n for n in list(names)[:30]} | {"▁", "▁▁"}
    return pieces + [(n, -rng.uniform(1, 12), "normal") for n in sorted(names)]


def best_score(text, scores, unknown):
    text = text.replace(" ", "▁")
    best = [0.0] + [-1e18] * len(text)
    for i in range(len(text)):
        best[i + 1] = max(best[i + 1], best[i] + unknown)
        for j in range(i + 1, min(len(text), i + 8) + 1):
            if text[i:j] in scores:
                best[j] = max(best[j], best[i] + scores[text[i:j]])
    return best[-1]


def test_scores_are_the_best_possible():
    pieces = small_model()
    model, scores = UnigramModel.of(pieces), {n: s for n, s, kind in pieces if kind == "normal"}
    rng = random.Random(1)
    texts = ["".join(rng.choice("aabbcé  \nz") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    unknown = min(scores.values()) - 10
    _, _, data, offsets = next(text_slices(pa.array(texts)))
    ids, at = model.encode(data, offsets)
    for k, text in enumerate(texts):
        names = [pieces[i] for i in ids[at[k]: at[k + 1]]]
        found = sum(s if kind == "normal" else 0 for _, s, kind in names)
        found += unknown * sum(kind == "byte" and not 0x80 <= int(n[3:5], 16) < 0xC0 for n, _, kind in names)
        assert np.isclose(found, best_score(" " + text if text else "", scores, unknown)), text


def test_trie_finds_exactly_its_keys():
    keys = {bytes(random.Random(i).choices(range(256), k=1 + i % 4)): i for i in range(500)}
    trie = DoubleArrayTrie(keys)
    for key in [*keys, b"\x00\x01\x02\x03\x04", b"zz"]:
        node = np.array([0])
        for byte in key:
            node = trie.step(node, np.array([byte])) if node[0] >= 0 else node
        assert (int(trie.value[node[0]]) if node[0] >= 0 else -1) == keys.get(key, -1)


def test_memory_does_not_grow_with_the_number_of_texts():
    """Random words, made up for the test: 6 MB of text."""
    model, rng = UnigramModel.of(small_model()), random.Random(2)
    texts = pa.array([" ".join("".join(rng.choices("abcé", k=7)) for _ in range(100)) for _ in range(7000)])
    tracemalloc.start()
    try:
        for _, _, data, offsets in text_slices(texts, SLICE):
            model.encode(data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()


def test_round_trip_of_documents_and_odd_texts(spark):
    model = load_model()
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).select("text")
    texts = docs.unionByName(spark.createDataFrame([(t,) for t in ODD], "text string"))
    coded = texts.withColumn("ids", encode(F.col("text"), model)).withColumn("back", decode(F.col("ids"), model))
    rows = coded.collect()
    assert all(r.text == r.back for r in rows)
    assert all((r.ids is None) == (r.text is None) for r in rows)
    plain = next(r for r in rows if r.text == ODD[-2])
    assert len(plain.ids) < 0.5 * len(plain.text)
