"""Document quality by attention over passages.

Labels say whether a document is good, not which part of it is bad. So a text
is cut into passages of ``PASSAGE`` words, and each is encoded on its own: how
its characters follow one another and how often its words repeat. A gated attention layer
weighs the passages, and their weighted sum is what a linear layer scores. Encoder,
attention and scores are trained together from the labels of whole documents, so a
long text with one bad stretch is judged by that stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import Words, mix, text_slices

PASSAGE = 64
# Labelled documents learned from at most, in hash order of their id.
SAMPLE = 6000
HIDDEN, ATTENTION = 24, 12
KEEP_ABOVE = 0.3

# Kinds of characters: letters a-z and beyond ASCII, A-Z, digits, spaces, other white space, and punctuation in groups.
_KINDS = 12
_KIND = np.zeros(256, np.int64)
for _k, _characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\v\f\r", ".,", "!?", "-'\"", ":;()", "#*$%&", "|<>[]{}", "@/\\=+_~^`"), 1):
    _KIND[list(_characters.encode())] = _k
_BLANK = 3
WIDTH = _KINDS * _KINDS + 4


def encode_passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, first passage of each text); a text without words is one passage."""
    words = Words(data, offsets)
    count = words.counts()
    passages = np.maximum(1, -(-count // PASSAGE))
    first = np.concatenate([[0], np.cumsum(passages)])
    text = np.repeat(np.arange(len(count)), passages)
    place = np.arange(len(text)) - first[text]
    word = words.first[text] + place * PASSAGE
    size = np.minimum(words.first[text + 1], word + PASSAGE) - word
    begin = np.where(place == 0, offsets[text], np.append(words.starts, len(data))[word])

    kind = _KIND[data]
    follow = np.append(kind[1:], _BLANK)
    ends = np.append(begin[1:], len(data)) - 1
    follow[ends[ends >= 0]] = _BLANK
    length = np.diff(np.append(begin, len(data)))
    row = np.repeat(np.arange(len(text)), length)
    pairs = np.bincount((row * _KINDS + kind) * _KINDS + follow, minlength=len(text) * _KINDS ** 2).reshape(len(text), -1)

    of = np.repeat(np.arange(len(text)), size)
    again = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    distinct = np.unique(mix(words.hashes + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    per_word = np.maximum(size, 1)
    return np.column_stack([
        pairs / np.maximum(length, 1)[:, None], np.bincount(of[1:][again], minlength=len(text)) / per_word,
        np.bincount(of[distinct], minlength=len(text)) / per_word, size / PASSAGE, np.minimum(length / per_word, 40) / 10]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Encoder, gated attention and linear score, with their gradients."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        layer = lambda a, b: rng.normal(0, a ** -0.5, (a, b))
        self.centre, self.spread = centre, spread
        self.weights = {"encode": layer(len(centre), HIDDEN), "shift": np.zeros(HIDDEN), "value": layer(HIDDEN, ATTENTION), "gate": layer(HIDDEN, ATTENTION),
                        "attend": layer(ATTENTION, 1)[:, 0], "score": layer(HIDDEN, 1)[:, 0], "bias": np.zeros(1)}

    def forward(self, passages: np.ndarray, first: np.ndarray) -> tuple:
        """Scores of texts whose passages begin at ``first``, and what the gradients need."""
        w, begins, text = self.weights, first[:-1], np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = np.clip((passages - self.centre) / self.spread, -8, 8)
        h = np.maximum(0, x @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        e = (value * gate) @ w["attend"]
        a = np.exp(e - np.maximum.reduceat(e, begins)[text])
        a /= np.add.reduceat(a, begins)[text]
        pooled = np.add.reduceat(a[:, None] * h, begins)
        return _sigmoid(pooled @ w["score"] + w["bias"]), (text, x, h, value, gate, a, pooled)

    def gradients(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        p, (text, x, h, value, gate, a, pooled) = self.forward(passages, first)
        error = (p - labels) / len(labels)
        d_pooled = (error[:, None] * w["score"])[text]
        d_a = (h * d_pooled).sum(axis=1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, first[:-1])[text])
        d_value = d_e[:, None] * w["attend"] * gate * (1 - value ** 2)
        d_gate = d_e[:, None] * w["attend"] * value * gate * (1 - gate)
        d_h = (a[:, None] * d_pooled + d_value @ w["value"].T + d_gate @ w["gate"].T) * (h > 0)
        return {"encode": x.T @ d_h, "shift": d_h.sum(axis=0), "value": h.T @ d_value, "gate": h.T @ d_gate,
                "attend": (value * gate).T @ d_e, "score": pooled.T @ error, "bias": error.sum(keepdims=True)}

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.forward(*encode_passages(data, offsets))[0]


def train(passages: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.004, seed: int = 5) -> PassageAttention:
    """Learn from the passages of each document and its label, with steps scaled by their gradients' size."""
    every = np.concatenate(passages).astype(float)
    model = PassageAttention(every.mean(axis=0), every.std(axis=0) + 0.01, seed)
    rng, speed, size, step = np.random.default_rng(seed), {}, {}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(passages))
        for at in range(0, len(order), batch):
            chosen, step = order[at: at + batch], step + 1
            first = np.concatenate([[0], np.cumsum([len(passages[i]) for i in chosen])])
            for name, g in model.gradients(np.concatenate([passages[i] for i in chosen]), first, labels[chosen]).items():
                g = g + 1e-4 * model.weights[name]
                speed[name] = 0.9 * speed.get(name, 0) + 0.1 * g
                size[name] = 0.99 * size.get(name, 0) + 0.01 * g * g
                move = (speed[name] / (1 - 0.9 ** step)) / (np.sqrt(size[name] / (1 - 0.99 ** step)) + 1e-8)
                model.weights[name] = model.weights[name] - rate * (1 - epoch / epochs) * move
    return model


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in text_slices(batch.column("text")):
            features, first = encode_passages(data, offsets)
            packed = [features[x:y].astype(np.float16).tobytes() for x, y in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("quality").slice(a, b - a), pa.array(packed, pa.binary())], names=["quality", "passages"])


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> PassageAttention | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of at most ``sample`` documents, each with its whole text.

    Null labels and labels without a document are left out; None if no label is left.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = sorted((r["passages"], r["quality"]) for r in known.mapInArrow(_pack, "quality int, passages binary").collect())
    if not found:
        return None
    return train([np.frombuffer(p, np.float16).reshape(-1, WIDTH).astype(np.float32) for p, _ in found], np.array([q for _, q in found], float))


def quality(text: Column, model: PassageAttention | None) -> Column:
    """Chance from 0 to 1 that a text is good. Null counts as empty, and an empty text as one passage without words; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(model.scores(data, offsets) for _, _, data, offsets in text_slices(texts)), np.zeros(0)]))

    return score(text)


def keep_good_texts(docs: DataFrame, model: PassageAttention | None, above: float = KEEP_ABOVE) -> DataFrame:
    """``docs`` with the texts that score ``above`` or more; columns stay as they are."""
    return docs.where(quality(F.col("text"), model) >= above)


def classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document; the labels of a fifth of the documents are never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_classifier(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_ABOVE).cast("int"))
