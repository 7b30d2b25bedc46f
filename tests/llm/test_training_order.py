"""Every sequence has one slot, and documents come back whole, also from the middle of the shards."""

import base64
import os

import numpy as np
import pytest

from replaylens.llm.training_order import END, RANKS, in_training_order, permute, read_shards, write_shards
from replaylens.session import scratch_folder


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 65537])
def test_slots_are_a_permutation(size):
    slots = permute(np.arange(size), size)
    assert sorted(slots.tolist()) == list(range(size))
    assert size < 100 or (slots != np.arange(size)).mean() > 0.9


def test_documents_come_back(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    rows = [(1, "a b c " * 40), (2, None), (3, ""), (None, "x"), (1, "again")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = in_training_order(frame, ranks, length=16, shard=4).collect()
    assert sorted(r.slot for r in got) == list(range(len(got)))
    assert all(len(r.tokens) == 32 and (r.shard, r.offset) == (r.slot // 4, r.slot % 4 * 32) for r in got)
    ids = np.concatenate([np.frombuffer(r.tokens, np.uint16) for r in got])
    assert (ids != END).sum() >= 120 and len(got) == 4 + (121 + 15) // 16
    assert in_training_order(frame.where("false"), ranks).collect() == []


def test_reading_resumes_at_any_slot_and_texts_decode(spark):
    """Texts made up for the test, one of them very long."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    with open(ranks, "rb") as file:
        piece = {int(b): base64.b64decode(a) for a, b in map(bytes.split, file)}
    texts = {i: f"Text {i}: é ü 中 " + f"word{i} " * (i * 7) for i in range(30)} | {30: "long text " * 20_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    ordered = in_training_order(docs, ranks, length=16, shard=50).cache()
    folder = scratch_folder(spark, "shards")
    for _ in range(2):  # a second run replaces the files by equal ones
        written = sorted(map(tuple, write_shards(ordered, folder).collect()))
    total = ordered.count()
    assert written == [(k, 50 * k, min(50, total - 50 * k)) for k in range(-(-total // 50))]
    every = list(read_shards(folder, length=16, shard=50))
    assert len(every) == total
    for slot in (0, 49, 50, 777, total - 1, total):
        rest = list(read_shards(folder, slot, length=16, shard=50))
        assert len(rest) == total - slot and all((a == b).all() for a, b in zip(rest, every[slot:], strict=True))
    ids = {}
    for r in ordered.orderBy("doc_id", "part").select("doc_id", "slot").collect():
        ids.setdefault(r.doc_id, []).extend(every[r.slot].tolist())
    assert {i: b"".join(piece[t] for t in found if t != END).decode() for i, found in ids.items()} == texts
