"""Toxicity scores by weak supervision.

Marks are words and word beginnings that occur in toxic documents far more
often than chance allows. Dealt over many lexicons, and joined by fixed insult
lists and patterns, they are voters: each votes "toxic" or abstains. A
generative label model estimates how often each voter is right and which voters
repeat each other, and gives every document of the sample a posterior label. A linear classifier over the marks is
trained on those posteriors and scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import Words, mix, run_hashes, text_slices
from replaylens.session import materialize

# Labelled documents learned from at most, in hash order of their id.
SAMPLE = 12_000
LEXICONS = 16
LEVELS = 4
PREDICT_ABOVE = 0.7
# Lengths in bytes of the word beginnings that can be marks.
BEGINNINGS = (4, 5, 6, 7)
# What makes a word a mark: its log-likelihood ratio over the base rate, and the share of toxic texts among those that hold it.
SIGNIFICANT, PRECISE = 12.0, 0.9

# Common insults of four languages.
INSULTS = {
    "en": "idiot moron stupid scum loser trash worthless pathetic disgusting dumb bastard bitch asshole retard",
    "de": "idiot dummkopf arschloch trottel abschaum versager schlampe wichser vollpfosten hurensohn",
    "fr": "idiot imbécile connard salope abruti crétin ordure enculé débile minable",
    "es": "idiota imbécil estúpido cabrón basura escoria pendejo gilipollas inútil puta",
}
# Shouting, and an insult aimed at the reader.
PATTERNS = (r"\b[A-Z]{4,}\b[^a-z]*!", r"(?i)\b(you|your|du|dein|tu|vous|tú|eres)\b[^.!?]{0,30}!")

_BETWEEN = np.ones(256, bool)
_BETWEEN[128:] = False
_BETWEEN[65:91] = False
_BETWEEN[97:123] = False
_WHOLE = 0x6C62272E07BB0143


def _marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every word and word beginning of a slice."""
    words = Words(data, offsets, lower=True, blank=_BETWEEN)
    text = np.repeat(np.arange(len(offsets) - 1), words.counts())
    kinds = [(mix(words.hashes ^ np.uint64(_WHOLE)), text)]
    length = words.ends - words.starts
    for size in BEGINNINGS:
        long = np.flatnonzero(length > size)
        kinds.append((run_hashes(words.bytes, words.starts[long], words.starts[long] + size, words.base) + np.uint64(size), text[long]))
    return np.concatenate([h for h, _ in kinds]), np.concatenate([t for _, t in kinds])


class MarkTable:
    """Sorted mark hashes with a bit filter before the search, and the features made of them.

    Feature ``LEVELS * m + k`` says that mark m stands in a text more than k
    times: a word beginning that clean texts hold once can still tell when it
    is frequent. ``used`` says which features count.
    """

    def __init__(self, hashes: np.ndarray, used: np.ndarray | None = None):
        self.hashes = np.unique(hashes)
        self.used = np.ones(LEVELS * len(self.hashes), bool) if used is None else used
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def keep(self, used: np.ndarray) -> MarkTable:
        """The table of those marks of which some feature is used."""
        held = used.reshape(-1, LEVELS).any(axis=1)
        return MarkTable(self.hashes[held], used[np.repeat(held, LEVELS)])

    def present(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(text, feature) pairs of a slice in the order of texts."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes, text = _marks(data, offsets)
        maybe = self.filter[(hashes >> np.uint64(44)).astype(np.int64)]
        hashes, text = hashes[maybe], text[maybe]
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        held = self.hashes[at] == hashes
        pairs, count = np.unique(text[held] * np.int64(len(self.hashes)) + at[held], return_counts=True)
        count = np.minimum(count, LEVELS)
        level = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        text, mark = np.divmod(np.repeat(pairs, count), len(self.hashes))
        feature = LEVELS * mark + level
        used = self.used[feature]
        return text[used], feature[used]


def _toxic_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            hashes, text = _marks(data, offsets)
            order = np.lexsort((text, hashes))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(text[order]) != 0)
            mark, count = np.unique(hashes[order][new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(mark.view(np.int64)), pa.array(count)], names=["mark", "n"])


def _count_marks(table: MarkTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(table.used)), np.int64)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                text, mark = table.present(data, offsets)
                label = batch.column("toxic").slice(first, last - first).to_numpy(zero_copy_only=False)[text]
                for k in (0, 1):
                    seen[k] += np.bincount(mark[label == k], minlength=len(table.used))
        some = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[0][some]), pa.array(seen[1][some])], names=["mark", "clean", "toxic"])
    return run


def _list_marks(table: MarkTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                text, mark = table.present(data, offsets)
                lists = np.split(mark, np.searchsorted(text, np.arange(1, last - first)))
                yield pa.RecordBatch.from_arrays([batch.column(c).slice(first, last - first) for c in ("toxic", "patterns")] + [pa.array(lists, pa.list_(pa.int64()))],
                                                 names=["toxic", "patterns", "marks"])
    return run


def label_model(votes: np.ndarray, prior: float, start: np.ndarray | None = None, rounds: int = 50) -> np.ndarray:
    """Posterior chance of "toxic" per row of 0/1 votes, from voters of unknown and related accuracy.

    Expectation maximisation over each voter's rate of votes on toxic and on
    clean rows, from ``start``: labels known already, or else the rows with
    most votes. What voters still share once the label is known is their
    correlation; a voter's evidence is divided by how much of it others repeat.
    """
    posterior = np.clip(votes.sum(axis=1) > np.quantile(votes.sum(axis=1), 1 - prior) if start is None else start, 0.02, 0.98).astype(float)
    weight = np.ones(votes.shape[1])
    for step in range(rounds):
        on = (votes.T @ posterior + 0.5) / (posterior.sum() + 1)
        off = (votes.T @ (1 - posterior) + 0.05) / ((1 - posterior).sum() + 1)
        if step % 10 == 0:
            rest = votes - posterior[:, None] * on - (1 - posterior[:, None]) * off
            spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
            shared = np.abs(rest.T @ rest / len(votes) / spread[:, None] / spread[None])
            np.fill_diagonal(shared, 0)
            weight = 1 / (1 + np.where(shared > 0.1, shared, 0).sum(axis=1))
        logit = np.log(prior / (1 - prior)) + votes @ (weight * np.log(on / off)) + (1 - votes) @ (weight * np.log((1 - on) / (1 - off)))
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def train_linear(rows: np.ndarray, columns: np.ndarray, size: int, labels: np.ndarray, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features (row, column) with soft labels."""
    weight, bias = np.zeros(size), -2.0
    speed, bias_speed = np.zeros(size), 0.0
    held = np.bincount(columns, minlength=size) + 1.0
    for _ in range(steps):
        logit = bias + np.bincount(rows, weight[columns], len(labels))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        # Each weight has a step of its own length: rare marks learn as fast as frequent ones.
        speed = 0.9 * speed - (np.bincount(columns, error[rows], size) + 0.001 * weight) / held
        bias_speed = 0.9 * bias_speed - error.mean()
        weight, bias = weight + 0.3 * speed, bias + 0.3 * bias_speed
    return weight, float(bias)


@dataclass(frozen=True)
class ToxicityModel:
    table: MarkTable
    weight: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, mark = self.table.present(data, offsets)
        logit = self.bias + np.bincount(text, self.weight[mark], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _insults() -> dict[str, np.ndarray]:
    found = {}
    for language, words in INSULTS.items():
        _, _, data, offsets = next(text_slices(pa.array([words])))
        found[language] = mix(Words(data, offsets, lower=True, blank=_BETWEEN).hashes ^ np.uint64(_WHOLE))
    return found


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of at most ``sample`` documents.

    Null labels and labels without a document are left out. Equal texts count once, as toxic if one of them is. Without any label
    the fixed insult lists alone decide.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    patterns = F.array(*[F.coalesce(F.col("text"), F.lit("")).rlike(p).cast("int") for p in PATTERNS])
    known = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text", patterns.alias("patterns"))
        .groupBy("text").agg(F.max(F.struct("toxic", "patterns")).alias("row")).select("row.toxic", "text", "row.patterns"), "toxicity-sample")
    common = known.where("toxic = 1").select("text").mapInArrow(_toxic_marks, "mark long, n long").groupBy("mark").agg(
        F.sum("n").alias("n")).where("n >= 3").collect()  # their number is bounded by the sample
    fixed = _insults()
    table = MarkTable(np.concatenate([np.array([r["mark"] for r in common], np.int64).view(np.uint64), *fixed.values()]))
    totals = dict(known.groupBy("toxic").count().collect())
    clean, toxic = np.zeros(len(table.used)), np.zeros(len(table.used))
    for r in known.select("toxic", "text").mapInArrow(_count_marks(table), "mark long, clean long, toxic long").groupBy("mark").agg(
            F.sum("clean"), F.sum("toxic")).collect():
        clean[r[0]], toxic[r[0]] = r[1], r[2]
    rate = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    seen = clean + toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(toxic > 0, toxic * np.log(toxic / seen / rate), 0) + np.where(clean > 0, clean * np.log(clean / seen / (1 - rate)), 0)
    listed = np.repeat(np.isin(table.hashes, np.concatenate(list(fixed.values()))), LEVELS)
    table = table.keep(((ratio > SIGNIFICANT) & (toxic >= PRECISE * seen)) | (listed & (toxic >= 0.5 * seen)))
    hashes = np.repeat(table.hashes, LEVELS)

    found = known.mapInArrow(_list_marks(table), "toxic int, patterns array<int>, marks array<long>").collect()
    rows = np.repeat(np.arange(len(found)), [len(r["marks"]) for r in found])
    columns = np.array([m for r in found for m in r["marks"]], np.int64)
    size, languages = len(table.used), list(fixed)
    votes = np.zeros((len(found), LEXICONS + len(languages) + len(PATTERNS)))
    votes[rows, (mix(hashes) % np.uint64(LEXICONS)).astype(np.int64)[columns]] = 1
    for k, language in enumerate(languages):
        votes[rows[np.isin(hashes, fixed[language])[columns]], LEXICONS + k] = 1
    if not totals:
        return ToxicityModel(table, np.full(size, 3.0), -2.0)
    votes[:, LEXICONS + len(languages):] = [r["patterns"] for r in found]
    weight, bias = train_linear(rows, columns, size, label_model(votes, rate))
    return ToxicityModel(table, weight, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts get the score of a text without marks."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(model.scores(data, offsets) for _, _, data, offsets in text_slices(texts)), np.zeros(0)]))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, above: float = PREDICT_ABOVE) -> DataFrame:
    """``docs`` without the texts that score ``above`` or more; columns stay as they are."""
    return docs.where(toxicity(F.col("text"), model) < above)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; the labels of a third of the documents are never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= PREDICT_ABOVE).cast("int"))
