"""Removal of passages that occur more than once anywhere in a corpus.

Every ``window`` consecutive words whose sequence also starts elsewhere, in the
same text or another, are removed wherever they stand, the first place
included. Words are runs without ASCII white space and must match exactly.

Equal windows share the smallest hash among their runs of ``GRAM`` words, so
that hash serves as their key. Consecutive windows of a text with one key form
a segment. Only segments whose key occurs again are looked at further, each
distinct one once. Segments of a key meet in one shard, where a compressed
FM-index of the shard's word sequences finds by backward search which parts of
each segment are repeated. A phrase that many texts share with different words
around it makes a key with more segments than one index takes; windows of such
a key are counted by a hash of all their words, which spreads them over any
number of tasks. The repeated parts then return to all texts that hold the
segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaylens.llm.fm_index import FMIndex
from replaylens.llm.words import Words, run_hashes, text_slices
from replaylens.session import materialize

WINDOW = 50
GRAM = 8
# Words of one index, and distinct segments of a key that one index takes at most; keys above either are counted.
INDEX_WORDS, CROWD = 1 << 18, 4096

_PRINT, _MARK = 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F


def _smallest_of(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _segments(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """(text, first word, length, key, print, weight) of each run of windows with one key."""
    gram = min(GRAM, window)
    total, span = len(words.hashes), window - gram + 1
    if total < window:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams = words.grams(gram)[: total - gram + 1]
    key = _smallest_of(grams, span)
    count = words.counts()
    text = np.repeat(np.arange(len(count)), count)[: len(key)]
    inside = np.arange(len(key)) + window <= words.first[1:][text]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    # A segment can repeat a window within itself only if its key stands in it twice.
    reach = last - first + span
    at = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach - first, reach)
    holds = np.add.reduceat(grams[at] == np.repeat(key[first], reach), np.cumsum(reach) - reach, dtype=np.int64) if len(first) else first
    after = last + window
    return (text[first], first - words.first[:-1][text[first]], after - first, key[first].view(np.int64),
            run_hashes(words.hashes, first, after, _PRINT).view(np.int64), np.minimum(holds, 2))


def _list_segments(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                text, start, length, key, mark, weight = _segments(Words(data, offsets), window)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("check").take(rows), pa.array(start.astype(np.int32)),
                     pa.array(length.astype(np.int32)), pa.array(key), pa.array(mark), pa.array(weight.astype(np.int32))],
                    names=["id", "check", "start", "length", "key", "print", "weight"])
    return run


def _wanted(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Words, pa.StructArray, np.ndarray, np.ndarray]]:
    """(bytes, words, wanted segments, first word, word after the last) for each slice of texts."""
    wanted = batch.column("wanted")
    for first, last, data, offsets in text_slices(batch.column("text")):
        words = Words(data, offsets)
        part = wanted.slice(first, last - first)
        row = np.repeat(np.arange(last - first), np.diff(part.offsets.to_numpy()))
        fields = part.flatten()
        start = words.first[row] + fields.field("start").to_numpy(zero_copy_only=False)
        yield data, words, fields, start, start + fields.field("length").to_numpy(zero_copy_only=False)


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted segment, cut from its text."""
    for batch in batches:
        for data, words, fields, start, stop in _wanted(batch):
            raw = data.tobytes()
            cut = [raw[a:b] for a, b in zip(words.starts[start].tolist(), words.ends[stop - 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [fields.field(c) for c in ("key", "print", "copies")] + [pa.array(cut, pa.binary())],
                names=["key", "print", "copies", "words"])


def _mark_windows(window: int):
    """A hash of each window of each wanted segment, and the window's place in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, fields, start, stop in _wanted(batch):
                count = stop - start - window + 1
                row = np.repeat(np.arange(len(count)), count)
                begin = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                at = start[row] + begin
                mark = run_hashes(words.hashes, at, at + window, _MARK)
                yield pa.RecordBatch.from_arrays(
                    [fields.field(c).take(pa.array(row)) for c in ("key", "print", "copies")]
                    + [pa.array(begin.astype(np.int32)), pa.array(mark.view(np.int64))],
                    names=["key", "print", "copies", "begin", "mark"])
    return run


def _search_shard(window: int):
    """Rows arrive sorted by key; keys share an index up to its size."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        raw = rows.column("words").combine_chunks()
        size = len(raw)
        held = pa.Array.from_buffers(pa.large_string() if pa.types.is_large_binary(raw.type) else pa.string(), size, raw.buffers(), offset=raw.offset)
        hashes, lengths = [], []
        for _, _, data, offsets in text_slices(held):
            words = Words(data, offsets)
            hashes.append(words.hashes)
            lengths.append(words.counts())
        hashes, lengths = np.concatenate(hashes), np.concatenate(lengths)
        _, codes = np.unique(hashes, return_inverse=True)
        codes = codes + 1
        index = FMIndex(codes, lengths, rows.column("copies").to_numpy())
        query, begin, end = index.repeated_runs(codes, np.concatenate([[0], np.cumsum(lengths)]), np.full(size, 2), window)
        at = pa.array(query)
        return pa.RecordBatch.from_arrays(
            [rows.column("key").take(at).combine_chunks(), rows.column("print").take(at).combine_chunks(),
             pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], names=["key", "print", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            key = batch.column("key").to_numpy()
            new = np.flatnonzero(key[1:] != key[:-1]) + 1
            if held and held[-1].column("key")[-1] != batch.column("key")[0]:
                new = np.concatenate([[0], new])
            lengths = np.cumsum(np.concatenate([[0], batch.column("length").to_numpy()]))
            at = 0
            for cut in new.tolist():
                if size + lengths[cut] - lengths[at] >= INDEX_WORDS:
                    held.append(batch.slice(at, cut - at))
                    yield search(pa.Table.from_batches(held))
                    held, size, at = [], 0, cut
            held.append(batch.slice(at))
            size += lengths[-1] - lengths[at]
        if held:
            yield search(pa.Table.from_batches(held))
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their repeated runs; other characters stay as they are."""
    for batch in batches:
        texts, runs = batch.column("text"), batch.column("runs")
        for first, last, data, offsets in text_slices(texts):
            words = Words(data, offsets)
            part = runs.slice(first, last - first)
            lists = part.fill_null([]) if part.null_count else part
            row = np.repeat(np.arange(last - first), np.diff(lists.offsets.to_numpy()))
            fields, total = lists.flatten(), len(words.hashes)
            edge = np.zeros(total + 1, np.int64)
            np.add.at(edge, words.first[row] + fields.field("begin").to_numpy(zero_copy_only=False), 1)
            np.add.at(edge, words.first[row] + fields.field("end").to_numpy(zero_copy_only=False), -1)
            gone = np.cumsum(edge)[:total] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            # A removed word takes the white space up to the next word of its text with it.
            limit = np.repeat(offsets[1:], words.counts())
            until = np.minimum(np.append(words.starts[1:], len(data)), limit)
            mask = np.zeros(len(data) + 1, np.int64)
            np.add.at(mask, words.starts[gone], 1)
            np.add.at(mask, until[gone], -1)
            stays = np.cumsum(mask)[:-1] == 0
            raw, at = data[stays].tobytes(), np.concatenate([[0], np.cumsum(stays)])[offsets].tolist()
            null = texts.slice(first, last - first).is_null().to_pylist() if texts.null_count else [False] * (last - first)
            clean = pa.array([None if x else raw[a:b].decode() for a, b, x in zip(at, at[1:], null, strict=False)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(first, last - first), clean, pa.array(words.counts()), pa.array(removed)],
                names=["row", "text", "n_words", "n_removed"])


def passages_removed(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, text, n_words, n_removed): each row of ``docs`` and its text without repeated passages.

    ``row`` is a struct of the other columns. A null text stays null and has no
    words; texts of fewer than ``window`` words never change. Rows that repeat
    another row's text, with the same doc_id or not, are repeats like any other.
    """
    others = [c for c in docs.columns if c != "text"]
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"), F.hash("text").alias("check"), "text",
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"))
    texts = keyed.select("id", "check", "text")
    # Listed twice, which costs less than to store the many segments that occur once.
    segments = texts.mapInArrow(_list_segments(window), "id long, check int, start int, length int, key long, print long, weight int")
    repeated = segments.groupBy("key").agg(F.sum("weight").alias("places")).where("places > 1").select("key")
    held = materialize(segments.drop("weight").join(repeated, "key"), "repeated-segments")

    distinct = held.groupBy("key", "print").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "check", "start", "length")).alias("at"))
    crowded = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("segments"), F.sum("at.length").alias("words")).where(
        (F.col("segments") > CROWD) | (F.col("words") > INDEX_WORDS)).select("key")

    def with_texts(segments: DataFrame) -> DataFrame:
        wanted = segments.groupBy("at.id", "at.check").agg(F.collect_list(F.struct(
            F.col("at.start").alias("start"), F.col("at.length").alias("length"), "key", "print", "copies")).alias("wanted"))
        return texts.join(wanted, ["id", "check"]).select("text", "wanted")

    cut = with_texts(distinct.join(crowded, "key", "left_anti")).mapInArrow(
        _cut_segments, "key long, print long, copies long, words binary")
    indexed = cut.withColumn("length", (F.length("words") / 5).cast("int")).repartition("key").sortWithinPartitions("key").mapInArrow(
        _search_shard(window), "key long, print long, begin int, end int")
    marks = with_texts(distinct.join(crowded, "key", "left_semi")).mapInArrow(
        _mark_windows(window), "key long, print long, copies long, begin int, mark long")
    again = marks.groupBy("key", "mark").agg(F.sum("copies").alias("places")).where("places > 1").select("key", "mark")
    counted = marks.join(again, ["key", "mark"]).select("key", "print", "begin", (F.col("begin") + window).alias("end"))
    runs = indexed.unionByName(counted)

    found = held.join(runs, ["key", "print"]).groupBy("id", "check").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("runs"))
    schema = T.StructType([T.StructField("row", keyed.schema["row"].dataType), T.StructField("text", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return keyed.join(found, ["id", "check"], "left").select("row", "text", "runs").mapInArrow(_remove, schema)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the same columns and rows, and texts without repeated passages."""
    return passages_removed(docs, window).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document for passages of 35 words, and a digest of the rest."""
    cleaned = passages_removed(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), window=35)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
