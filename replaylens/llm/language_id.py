"""Language of a text from averaged embeddings of its hashed subwords.

A text's subwords are its runs of three and four bytes, with ASCII letters in
lower case and digits, punctuation and white space all alike. Each has a row in
an embedding table; the mean of a text's rows goes through a linear softmax.
Both are trained by stochastic gradient descent. Since the mean and the linear
layer commute, the trained model is applied as one table of class scores per
subword, so a text costs a lookup and a sum for each of its bytes.

Scores are calibrated on documents kept aside: a score is the chance that the
prediction is right, and texts with a score below ``REJECT`` are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import text_slices

# Documents per language that the model is trained on, about; chosen by a hash of their id.
PER_LANGUAGE = 1500
BUCKETS, DIMENSIONS, EPOCHS = 1 << 16, 16, 6
REJECT = 0.5
UNKNOWN = "und"

_FOLD = np.full(256, 32, np.uint32)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def _subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the three and the four bytes from each position on; each text is followed by spaces."""
    run = _FOLD[data]
    four, ends = run.copy(), offsets[1:]
    for k in (1, 2, 3):
        if k == 3:
            three = four.copy()
        follow = np.full(len(run), 32, np.uint32)
        follow[:-k] = run[k:]
        for back in range(1, k + 1):
            follow[ends[ends >= back] - back] = 32
        four |= follow << np.uint32(8 * k)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return (three * np.uint32(2654435761)) >> shift, (four * np.uint32(2246822519)) >> shift


def _packed(buckets: np.ndarray, counts: np.ndarray) -> bytes:
    """Rising buckets and their counts, in some two bytes for both: gaps and counts are mostly small, so they deflate well."""
    return compress(counts.astype(np.uint32).tobytes() + np.diff(buckets, prepend=0).astype(np.uint16).tobytes(), 1)


def _unpacked(example: bytes | pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and the share that each has in its text."""
    data = decompress(example)
    counts = np.frombuffer(data, np.uint32, len(data) // 6)
    buckets = np.cumsum(np.frombuffer(data, np.uint16, offset=counts.nbytes), dtype=np.uint16)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct subwords of each training text with their counts, packed."""
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            both = np.stack(_subwords(data, offsets))
            packed = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                packed.append(_packed(*np.unique(both[:, a:b].astype(np.int64), return_counts=True)))
            part = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("aside"), pa.array(packed, pa.binary())], names=["lang", "aside", "subwords"])


@dataclass(frozen=True)
class LanguageModel:
    """Class scores per subword, biases, and the temperature that calibrates them."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = (logits + self.bias) / self.temperature
        e = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            three, four = _subwords(data, offsets)
            for k in range(len(self.languages)):
                column = self.table[k]
                out[full, k] = np.add.reduceat(column[three] + column[four], offsets[:-1][full], dtype=np.float64)
            out[full] /= 2 * np.diff(offsets)[full, None]
        return out


def _mean_rows(table: np.ndarray, buckets: Sequence[np.ndarray], shares: Sequence[np.ndarray]) -> np.ndarray:
    ends = np.cumsum([len(b) for b in buckets])
    return np.add.reduceat(table[np.concatenate(buckets)] * np.concatenate(shares)[:, None], np.concatenate([[0], ends[:-1]]), axis=0)


def train(examples: list[tuple[int, bool, bytes | pa.Buffer]], languages: tuple[str, ...], seed: int = 11) -> LanguageModel:
    """Gradient descent over (class, aside, packed subwords); rows set aside calibrate the scores.

    Subwords are unpacked for each step anew, so that memory holds little more than the packed sample.
    """
    rng = np.random.default_rng(seed)
    inner = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    outer, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    learn = [e for e in examples if not e[1]] or examples
    batch = 16
    steps = EPOCHS * (len(learn) // batch + 1)
    for step in range(steps):
        rate = 1.0 - step / steps
        chosen = [learn[i] for i in rng.integers(0, len(learn), batch)]
        buckets, shares = zip(*(_unpacked(e[2]) for e in chosen), strict=True)
        hidden = _mean_rows(inner, buckets, shares)
        logits = hidden @ outer + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(batch), [e[0] for e in chosen]] -= 1
        back = (p @ outer.T).astype(np.float32)
        outer -= rate * hidden.T @ p / batch * 4
        bias -= rate * p.mean(axis=0) * 0.1
        lengths = [len(b) for b in buckets]
        # Shares are small numbers, so the embedding rows take long steps.
        np.subtract.at(inner, np.concatenate(buckets), 20 * rate * np.repeat(back, lengths, axis=0) * np.concatenate(shares)[:, None])
    model = LanguageModel(languages, np.ascontiguousarray((inner @ outer).T.astype(np.float32)), bias)
    aside = [e for e in examples if e[1]] or examples
    logits = np.concatenate([_mean_rows(model.table.T, *([x] for x in _unpacked(e[2]))) for e in aside])
    right = (np.arange(len(aside)), np.array([e[0] for e in aside]))
    loss = {t: -np.log(LanguageModel(languages, model.table, bias, t).probabilities(logits)[right] + 1e-9).mean()
            for t in np.geomspace(0.05, 5, 40).tolist()}
    return LanguageModel(languages, model.table, bias, min(loss, key=loss.get))


def fit_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on documents (doc_id, text, lang) whose language is known.

    About ``per_language`` documents of each language take part, each once with
    its whole text and once with a short piece of it, so that short texts are
    learned too. Rows without id, text, language or any letter are left out.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & _has_letter(F.col("text")))
    held = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("held"))  # a row per language
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rows = usable.join(F.broadcast(held), "lang").where(share * F.col("held") < per_language).select(
        "lang", (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)) == 0).alias("aside"), F.explode(F.array(
            "text", F.expr("substr(text, 1 + cast(pmod(xxhash64(doc_id, 3), greatest(length(text) - 40, 1)) as int), 40)"))).alias("text"))
    # The sample stays packed in Arrow's buffers; the model only reads views of them.
    found = rows.mapInArrow(_examples, "lang string, aside boolean, subwords binary").toArrow()
    languages = tuple(sorted(set(found["lang"].to_pylist())))

    def place(example: tuple) -> tuple:
        """The same order wherever the rows came from."""
        buckets, shares = _unpacked(example[2])
        return *example[:2], len(buckets), crc32(buckets), crc32(shares)

    examples = sorted(((languages.index(lang), aside, x.as_buffer()) for lang, aside, x in zip(
        found["lang"].to_pylist(), found["aside"].to_pylist(), found["subwords"], strict=True)), key=place)
    if not examples:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    return train(examples, languages)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score, rejected) for each text.

    Texts that are null or have no letter, and all texts if the model knows no
    language, get ``und`` and score 0 and are rejected.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for _, _, data, offsets in text_slices(texts):
            p = model.probabilities(model.logits(data, offsets))
            best.append(p.argmax(axis=1))
            score.append(p.max(axis=1))
        names = pa.array(model.languages).take(pa.array(np.concatenate([*best, np.zeros(0, np.int64)])))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate([*score, np.zeros(0)]))], names=["lang", "score"])

    found = predict(F.when(_has_letter(text), text))
    known = _has_letter(text)
    return F.struct(F.when(known, found["lang"]).otherwise(UNKNOWN).alias("lang"), F.when(known, found["score"]).otherwise(0.0).alias("score"),
                    (~known | (found["score"] < REJECT)).alias("rejected"))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts whose language the model rejects; columns stay as they are."""
    return docs.where(~language(F.col("text"), model)["rejected"])


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), fit_language_model(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
