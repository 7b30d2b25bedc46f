"""Hard negatives for contrastive training: the rows of other labels that come closest to an anchor.

Scores are inner products of vectors rounded down to multiples of a fixed
step, so they are whole numbers and the same everywhere. The search is exact.

Anchors are grouped by direction. For each group all rows are listed once, in the
order of an upper bound on the score they can reach with any member: a row's
angle to the group's centre, less the widest angle of a member, is the least angle
between the two. Every member walks that shared list and stops where the
bound falls below what it has found already; no later row can change its result.
A group's list is dealt over ``PARTS`` tasks, each of which reads it as a stream.

The list is walked twice: for each anchor's positives first, and then for the
negatives, whose scores must lie within a range that the positives set.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylens.session import materialize

# Steps per unit of a component.
SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score, in percent of the positive's.
LEAST, MOST = 50, 95
# Anchors that share a list, groups at most, anchors the groups are fitted on at most, and tasks for each list.
MEMBERS, GROUPS, SAMPLE, PARTS = 512, 256, 4096, 16
# Rows of a list that are scored at once.
CHUNK = 1024

_TASK = "task string, id long, label long, vector array<double>, bound double, limits array<long>"
_FOUND = "anchor_id long, slot int, id long, score long"


def whole_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) of the rows that take part, with components in whole steps.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part. Rows that repeat an id count as one: the smallest.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return usable.select(F.col("id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row")).groupBy(
        "id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and vectors of length one; a zero vector stays."""
    length = np.sqrt((vectors ** 2).sum(axis=1))
    return length, vectors / np.maximum(length, 1e-300)[:, None]


def group_centres(vectors: np.ndarray, groups: int, steps: int = 8) -> np.ndarray:
    """Centres of length one by k-means over directions."""
    _, rows = _directions(vectors)
    centres = rows[np.linspace(0, len(rows) - 1, groups).astype(int)]
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length, moved = _directions(sums)
        centres = np.where(length[:, None] > 0, moved, centres)
    return centres


def _angles(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length, rows = _directions(vectors)
    return length, np.arccos(np.clip(rows @ centres.T, -1, 1))


def _nearest_group(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, angles = _angles(_matrix(batch.column("vector")), centres)
                group = angles.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(group.astype(np.int32)), pa.array(angles[np.arange(len(group)), group])],
                    names=["id", "label", "vector", "group", "angle"])
    return run


@dataclass(frozen=True)
class Group:
    """Anchors of like direction: widest angle to the centre, number of blocks, and the lowest bound still of use."""

    width: float
    blocks: int
    least: float = -math.inf


def _bounded(centres: np.ndarray, groups: dict[int, Group]):
    """Each row once for every group, with its bound for a member of length one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            length, angles = _angles(_matrix(batch.column("vector")), centres)
            for k, group in groups.items():
                # The margin covers rounding, so that no row is ever placed too late.
                bound = length * (np.cos(np.maximum(0, angles[:, k] - group.width)) + 1e-6)
                use = np.flatnonzero(bound >= group.least)
                part = batch.take(pa.array(use))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(use), k, np.int32)), pa.array(bound[use])],
                                                 names=["id", "label", "vector", "group", "bound"])
    return run


class Walk:
    """The members of one task, and the best rows each has found for each of its slots so far.

    ``allowed`` says for members, labels and scores which rows a slot takes.
    """

    def __init__(self, ids, labels, vectors, limits, slots: int, keep: int, allowed: Callable):
        self.ids, self.labels, self.vectors, self.limits = ids, labels, vectors, limits
        self.slots, self.keep, self.allowed = slots, keep, allowed
        self.length = np.sqrt((vectors ** 2).sum(axis=1))
        self.found = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        self.needed = np.full((len(ids), slots), -np.inf)

    def over(self, bound: float) -> bool:
        """Whether no row with this bound or a lower one can enter any member's result."""
        return not self._open(bound).any()

    def _open(self, bound: float) -> np.ndarray:
        least = self.needed
        if self.limits is not None:  # a slot with a limit below zero takes nothing
            least = np.where(self.limits < 0, np.inf, np.maximum(least, self.limits * LEAST / 100))
        return self.length * bound >= least.min(axis=1)

    def take(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, bound: float) -> None:
        member = np.flatnonzero(self._open(bound))
        scores = self.vectors[member] @ vectors.T
        same = self.labels[member][:, None] == labels[None]
        other = self.ids[member][:, None] != ids[None]
        places, rows, values = [self.found[0]], [self.found[1]], [self.found[2]]
        for slot in range(self.slots):
            fits = self.allowed(same, scores, None if self.limits is None else self.limits[member, slot][:, None]) & other
            masked = np.where(fits, scores, -np.inf)
            enough = np.partition(masked, -self.keep, axis=1)[:, -self.keep] if len(ids) > self.keep else np.full(len(member), -np.inf)
            at, row = np.nonzero(fits & (masked >= np.maximum(enough, self.needed[member, slot])[:, None]))
            places.append(member[at] * self.slots + slot)
            rows.append(ids[row])
            values.append(scores[at, row])
        place, row, value = (np.concatenate(x) for x in (places, rows, values))
        order = np.lexsort((row, -value, place))
        place, row, value = place[order], row[order], value[order]
        first = np.searchsorted(place, place)
        rank = np.arange(len(place)) - first
        last = place[rank == self.keep - 1]
        self.needed.reshape(-1)[last] = value[rank == self.keep - 1]
        self.found = [x[rank < self.keep] for x in (place, row, value)]

    def result(self) -> pa.RecordBatch:
        place, row, value = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[place // self.slots]), pa.array((place % self.slots).astype(np.int32)), pa.array(row), pa.array(value.astype(np.int64))],
            names=["anchor_id", "slot", "id", "score"])


def _positive(same: np.ndarray, scores: np.ndarray, limit: None) -> np.ndarray:
    return same


def _negative(same: np.ndarray, scores: np.ndarray, limit: np.ndarray) -> np.ndarray:
    return ~same & (100 * scores >= LEAST * limit) & (100 * scores <= MOST * limit)


def _walk(slots: int, keep: int, allowed: Callable):
    """Rows arrive sorted by task: its members first, which have no bound, then its part of the list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, walk, members = None, None, []

        def begin() -> Walk:
            held = pa.Table.from_batches(members).combine_chunks()
            column = lambda name: held.column(name).combine_chunks()
            limits = None
            if column("limits").null_count == 0:
                limits = np.asarray(column("limits").flatten(), float).reshape(len(held), slots)
            return Walk(column("id").to_numpy(), column("label").to_numpy(), _matrix(column("vector")), limits, slots, keep, allowed)

        for batch in batches:
            names = batch.column("task")
            ends = np.flatnonzero(np.asarray(pc.not_equal(names[1:], names[:-1]))) + 1 if len(names) else []
            for a, b in zip([0, *ends], [*ends, len(names)], strict=True):
                if a == b:
                    continue
                if names[a].as_py() != task:
                    if walk:
                        yield walk.result()
                    task, walk, members = names[a].as_py(), None, []
                part = batch.slice(a, b - a)
                heads = part.column("bound").null_count
                if heads:
                    members.append(part.slice(0, heads))
                if heads == len(part) or not members:
                    continue
                walk = walk or begin()
                bound = part.column("bound").slice(heads).to_numpy()
                for at in range(0, len(bound), CHUNK):
                    if walk.over(bound[at]):
                        break
                    rows = part.slice(heads + at, CHUNK)
                    walk.take(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector")), bound[at])
        if walk:
            yield walk.result()
    return run


def _search(rows: DataFrame, anchors: DataFrame, centres: np.ndarray, groups: dict[int, Group], slots: int, keep: int, allowed: Callable) -> DataFrame:
    """(anchor_id, slot, id, score): the ``keep`` best rows for each slot of each anchor (id, label, vector, group, limits)."""
    blocks = F.create_map(*[F.lit(x) for k, g in groups.items() for x in (k, g.blocks)])[F.col("group")]
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    task = lambda block, part: F.concat_ws("/", "group", block, part).alias("task")
    listed = rows.select("id", "label", "vector").mapInArrow(_bounded(centres, groups), "id long, label long, vector array<double>, group int, bound double")
    listed = listed.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        task("block", part), "id", "label", "vector", "bound", F.lit(None).cast("array<long>").alias("limits"))
    members = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).select(
        task(F.pmod(F.xxhash64("id", F.lit(1)), blocks), "part"), "id", "label", "vector", F.lit(None).cast("double").alias("bound"), "limits")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, so that few rows with much work aren't merged
    found = members.unionByName(listed).repartition(tasks, "task").sortWithinPartitions("task", F.col("bound").desc_nulls_first(), "id").mapInArrow(
        _walk(slots, keep, allowed), _FOUND)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``rows`` (id, label, vector).

    An anchor's positives are the ``POSITIVES`` other rows of its label with the highest
    scores. For each of them come the ``NEGATIVES`` best rows of other labels whose
    score lies between ``LEAST`` and ``MOST`` percent of the positive's; ties go to
    the smaller id. Which rows take part is stated at ``whole_vectors``; vectors shorter than
    the longest count as filled up with zeros. Anchors without positives, and positives
    without negatives in that range (all with a score below zero), have no rows; so has an empty table.
    Scores are exact up to 2**53 and rounded beyond.
    """
    whole = materialize(whole_vectors(rows, scale), "whole-vectors")
    size, wanted = whole.agg(F.max(F.size("vector")), F.count_if(is_anchor)).first()
    if not wanted or not size:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    anchors = whole.where(is_anchor)

    fitted = anchors.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    centres = group_centres(np.array([r["vector"] for r in fitted]), min(GROUPS, len(fitted), math.ceil(wanted / MEMBERS)))
    anchors = materialize(anchors.mapInArrow(_nearest_group(centres), "id long, label long, vector array<double>, group int, angle double"), "anchors")
    groups = {r["group"]: Group(r["width"], math.ceil(r["n"] / MEMBERS)) for r in anchors.groupBy("group").agg(
        F.max("angle").alias("width"), F.count(F.lit(1)).alias("n")).collect()}  # one row for each group

    unlimited = anchors.withColumn("limits", F.lit(None).cast("array<long>"))
    positives = materialize(_search(whole, unlimited, centres, groups, 1, POSITIVES, _positive).select("anchor_id", "rank", "id", "score"), "positives")
    # A slot without a positive gets a limit below zero, which no score satisfies.
    slots = positives.groupBy("anchor_id").agg(*[F.coalesce(F.max(F.when(F.col("rank") == k + 1, F.col("score"))), F.lit(-1)).alias(f"s{k}") for k in range(POSITIVES)])
    limited = anchors.join(slots.select(F.col("anchor_id").alias("id"), F.array(*[f"s{k}" for k in range(POSITIVES)]).alias("limits")), "id")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    lowest = F.array_min(F.filter("limits", lambda x: x >= 0)) * LEAST / 100
    least = dict(limited.groupBy("group").agg(F.min(F.when(length > 0, lowest / length).otherwise(F.lit(float("-inf"))))).collect())
    groups = {k: Group(g.width, g.blocks, least[k] - 1e-6 * abs(least[k])) for k, g in groups.items() if least.get(k) is not None}
    if not groups:
        return positives.where("false").select("anchor_id", F.col("id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                                               F.col("score").alias("positive_score"), F.col("score").alias("negative_score"))
    limited = limited.where(F.col("group").isin(list(groups)))
    negatives = _search(whole, limited, centres, groups, POSITIVES, NEGATIVES, _negative)
    return negatives.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(
        positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
