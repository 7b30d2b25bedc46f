"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document's set holds its distinct runs of ``SHINGLE`` words. Hash minima
stand for the set. Rows of minima form bands; documents that agree in a band
are candidates. Of the first ``HASHES`` minima only ``BITS`` low bits are kept and
packed, and the share of equal bit groups, corrected for chance agreement,
estimates the similarity of two candidates. What passes the estimate is
confirmed on the full sets.

How the work is spread:

* Documents with equal sets are one node, so copies cost one row each.
* Candidates are gathered into groups by linking each bucket's documents to
  one of them, never in pairs.
* A group is compared in blocks of ``BLOCK`` documents with sets of like size:
  every pair of blocks whose sizes allow a link is a task of its own with bounded
  memory, and reports only links that join parts not yet joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import Words, mix, run_hashes, text_slices
from replaylens.operators.graph import connected_components
from replaylens.session import materialize

SHINGLE, PERCENT = 5, 80
HASHES, BITS = 128, 2
# A pair at a similarity of 0.8 shares no band once in 80,000 times; one at 0.3 shares one in a hundred times.
BANDS, ROWS = 48, 7
BLOCK = 128
# Four standard errors of the estimate at a true similarity of 0.8.
MARGIN = 0.18

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_FEATURES = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"


def _sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts of a slice, and where each text's begin."""
    words = Words(data, offsets, lower=True)
    grams, first, count = words.grams(shingle), words.first, words.counts()
    short = np.flatnonzero((count > 0) & (count < shingle))
    grams[first[:-1][short]] = run_hashes(words.hashes, first[:-1][short], first[1:][short], words.base)
    kept = np.where(count >= shingle, count - shingle + 1, np.minimum(count, 1))
    parts = [np.unique(grams[a: a + n]) for a, n in zip(first[:-1].tolist(), kept.tolist(), strict=True)]
    sizes = np.array([len(p) for p in parts], np.int64)
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(sizes)])


def _features(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for first, last, data, offsets in text_slices(texts):
                values, at = _sets(data, offsets, shingle)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                minima = np.zeros((len(_FACTORS), last - first), np.uint64)
                digest = np.zeros((last - first, 2), np.uint64)
                if len(full):
                    begins = at[:-1][full]
                    for k, factor in enumerate(_FACTORS):
                        minima[k, full] = np.minimum.reduceat(values * factor, begins)
                    digest[full, 0] = np.add.reduceat(mix(values), begins)
                    digest[full, 1] = np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5A5A5A5A5)), begins)
                mixed = mix(minima)
                low = (mixed[:HASHES] & np.uint64((1 << BITS) - 1)).astype(np.uint8).T
                bits = np.unpackbits(low[:, :, None], axis=2, bitorder="little")[:, :, :BITS].reshape(last - first, -1)
                signature = np.packbits(bits, axis=1)
                bands = np.stack([mix(np.bitwise_xor.reduce(mixed[r: r + ROWS] * _FACTORS[:ROWS, None], axis=0) + np.uint64(r))
                                  for r in range(0, len(_FACTORS), ROWS)], axis=1)
                n = bands.shape[1]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, last - first).cast(pa.int64()), pa.array(sizes),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), last - first, [None, pa.py_buffer(digest.tobytes())]).cast(pa.binary()),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(signature.shape[1]), last - first, [None, pa.py_buffer(signature.tobytes())]).cast(pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, (last - first + 1) * n, n, dtype=np.int32)), pa.array(bands.reshape(-1).view(np.int64))),
                ], names=["doc_id", "n_shingles", "digest", "signature", "bands"])
    return run


def estimated_similarity(equal: np.ndarray) -> np.ndarray:
    """Similarity from the number of equal b-bit minima, without the chance agreements."""
    chance = 1.0 / (1 << BITS)
    return (equal / HASHES - chance) / (1 - chance)


def _equal_minima(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For packed signatures of two blocks, how many minima agree in all their bits."""
    differs = a[:, None, :] ^ b[None, :, :]
    folded = differs.copy()
    for shift in range(1, BITS):
        folded |= differs >> np.uint64(shift)
    ones = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    return HASHES - np.bitwise_count(folded & ones).sum(axis=2, dtype=np.int64)


def _links(ids: list, side: np.ndarray, signatures: np.ndarray, sets: list, percent: int) -> list[tuple[int, int]]:
    """Confirmed links between two blocks, or inside one, that join parts not yet joined."""
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    inside = not len(right)
    right = left if inside else right
    equal = _equal_minima(signatures[left], signatures[right])
    likely = np.argwhere(estimated_similarity(equal) >= percent / 100 - MARGIN)
    if inside:
        likely = likely[likely[:, 0] < likely[:, 1]]
    likely = likely[np.argsort(-equal[likely[:, 0], likely[:, 1]], kind="stable")]
    parent = list(range(len(ids)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    found = []
    for i, j in zip(left[likely[:, 0]].tolist(), right[likely[:, 1]].tolist(), strict=True):
        if (p := top(i)) == (q := top(j)):
            continue
        a, b = sets[i], sets[j]
        if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            continue
        small, large = (a, b) if len(a) < len(b) else (b, a)
        at = np.searchsorted(large, small)
        at[at == len(large)] = 0
        both = int((large[at] == small).sum())
        if 100 * both >= percent * (len(a) + len(b) - both):
            parent[p] = q
            found.append((ids[i], ids[j]))
    return found


def _compare_blocks(percent: int):
    """Rows arrive sorted by task; each task's documents are compared once all are there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, []

        def done() -> pa.RecordBatch:
            ids, side, signatures, sets = zip(*held, strict=True)
            found = _links(ids, np.array(side), np.stack([np.frombuffer(s, np.uint64) for s in signatures]),
                           [np.frombuffer(s, np.uint64) for s in sets], percent)
            return pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in found], pa.int64()),
                                               "b": pa.array([x for _, x in found], pa.int64())})

        for batch in batches:
            columns = [batch.column(c) for c in ("task", "doc_id", "side", "signature", "shingles")]
            for i in range(batch.num_rows):
                now, *row = (c[i].as_py() for c in columns)
                if now != task and held:
                    yield done()
                    held = []
                task = now
                held.append(row)
        if held:
            yield done()
    return run


def _with_sets(shingle: int):
    """Replace texts by their packed shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                values, at = _sets(data, offsets, shingle)
                packed = pa.array([values[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("doc_id", "meets", "signature")] + [packed], names=["doc_id", "meets", "signature", "shingles"])
    return run


def _candidate_groups(nodes: DataFrame) -> DataFrame:
    """(node, component) for documents that share a band with another one."""
    bands = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return connected_components(bands.join(shared, "band").where("doc_id != first").select("doc_id", "first"))


def _blocks(groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(doc_id, signature, meets): the comparisons that each document of a group takes part in, and on which side.

    Sets of linked documents differ in size by ``percent`` at most, so with levels
    that far apart a document can only be linked within its level and the two next
    to it. Every two blocks of such levels meet once.
    """
    level = F.floor(F.log("n_shingles") / F.lit(1.001 * math.log(100 / min(percent, 99)))).cast("int")
    members = groups.join(nodes.select(F.col("doc_id").alias("node"), "signature", level.alias("level")), "node")
    counts = members.groupBy("component", "level").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # A set of a billion shingles is on level 93, which bounds the map.
    counts = counts.groupBy("component").agg(F.map_from_entries(F.collect_list(F.struct("level", "blocks"))).alias("blocks"))
    placed = members.join(counts, "component").withColumn("own", F.expr(
        "named_struct('level', level, 'block', cast(pmod(xxhash64(node), blocks[level]) as int))"))
    others = ("flatten(transform(filter(array(level - 1, level, level + 1), l -> map_contains_key(blocks, l)), "
              "l -> transform(sequence(0, blocks[l] - 1), b -> named_struct('level', l, 'block', b))))")
    return placed.select(F.col("node").alias("doc_id"), "signature", F.expr(
        f"transform({others}, o -> named_struct('task', to_json(named_struct('g', component, 'low', least(own, o), 'high', greatest(own, o))), "
        "'side', if(own <= o, 0, 1)))").alias("meets"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets share at least ``percent`` of
    their union. ``component_id`` is the smallest doc_id reachable over links,
    and ``kept`` marks that document. Letters A-Z count as lower case; texts
    shorter than ``shingle`` words have their whole word sequence as only
    member. Null texts and texts without words have an empty set and link with
    nothing. Rows that repeat a doc_id count as one document. Rows without
    doc_id link with nothing, have a null component and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = materialize(docs.mapInArrow(_features(shingle), _FEATURES), "minhash")
    usable = features.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(usable.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    first = usable.join(classes.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"])
    nodes = materialize(first.groupBy("doc_id").agg(F.min(F.struct("digest", "n_shingles", "signature", "bands")).alias("n"))
                        .select("doc_id", "n.n_shingles", "n.signature", "n.bands"), "nodes")

    wanted = docs.join(_blocks(_candidate_groups(nodes), nodes, percent), "doc_id").mapInArrow(
        _with_sets(shingle), "doc_id long, meets array<struct<task: string, side: int>>, signature binary, shingles binary")
    tasks = wanted.select("doc_id", F.explode("meets").alias("meet"), "signature", "shingles").select("doc_id", "meet.*", "signature", "shingles")
    confirmed = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare_blocks(percent), "a long, b long")

    found = connected_components(confirmed)
    known = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    alone = features.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("doc_id")).alias("component_id"))
    linked = usable.join(known, "digest").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns unchanged.

    Every row counts as a document of its own, whether its doc_id is null,
    repeated or unique. The row with the smallest doc_id stays. Rows without
    words are in no group and all stay.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle, percent)
    order = F.struct(F.col("doc.doc_id").isNull().alias("last"), F.col("doc.doc_id").alias("doc_id"), "row")
    first = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", order.alias("order")), "row").groupBy(
        "component_id").agg(F.min("order").alias("order")).select("order.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table on runs of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4)
