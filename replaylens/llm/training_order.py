"""Token sequences of one length in a shuffled order that needs no shuffle table.

A keyed Feistel permutation gives the sequence with index i its slot in the
training order; values outside the range walk on until they fall inside. Range
partitions of slots are then written in order, one file for each shard. Each record has
the same number of bytes, so a reader resumes at any slot by its shard and offset.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import mix
from replaylens.session import materialize

LENGTH, SHARD, KEY = 1024, 8192, 20240229
RANKS, END = "byte_bpe_50k.tiktoken", 50256
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(index: np.ndarray, size: int, key: int = KEY, rounds: int = 6) -> np.ndarray:
    """The slot below ``size`` of each index below ``size``; no two share one."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    slot, walking = index.astype(np.uint64), np.ones(len(index), bool)
    while walking.any():
        left, right = slot[walking] >> np.uint64(half), slot[walking] & low
        for k in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 31 + k) << 32 & (1 << 63) - 1)) & low)
        slot[walking] = left << np.uint64(half) | right
        walking = slot >= size
    return slot.astype(np.int64)


def _sequences(path: str, length: int):
    """An Arrow function from texts to records of ``length`` two-byte token ids; each worker loads the ranks once."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    held: list = []

    def records(texts: pa.Array) -> pa.Array:
        import tiktoken

        if not held:
            held.append(tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}))
        out = []
        for text in texts:
            ids = np.array(held[0].encode_ordinary(text.as_py() or ""), np.uint16)
            full = np.full((len(ids) // length + 1, length), END, np.uint16)
            full.reshape(-1)[:len(ids)] = ids
            out.append([row.tobytes() for row in full])
        return pa.array(out, pa.list_(pa.binary()))

    return F.arrow_udf(records, "array<binary>")


def in_training_order(docs: DataFrame, ranks: str, length: int = LENGTH, shard: int = SHARD, key: int = KEY) -> DataFrame:
    """(slot, shard, offset, doc_id, part, tokens): all sequences of ``docs``, sorted by slot in range partitions.

    ``tokens`` holds ``length`` ids of two bytes; a document's last sequence is
    filled up with end marks. Null and empty texts give one such sequence.
    """
    parts = docs.select("doc_id", F.posexplode(_sequences(ranks, length)("text")).alias("part", "tokens"))
    stored = materialize(parts.withColumn("id", F.monotonically_increasing_id()), "sequences")
    block = F.shiftright("id", 33)
    counts = sorted(stored.groupBy(block.alias("block")).count().collect())  # a row for each task that wrote
    total, first = 0, {}
    for b, n in counts:
        first[b], total = total, total + n
    starts = np.zeros(max(first, default=0) + 1, np.int64)
    starts[list(first)] = list(first.values())

    def slots(ids: pa.Array) -> pa.Array:
        number = ids.to_numpy(zero_copy_only=False)
        return pa.array(permute(starts[number >> 33] + (number & ((1 << 33) - 1)), total, key))

    placed = stored.withColumn("slot", F.arrow_udf(slots, "long")("id"))
    return placed.select("slot", F.expr(f"slot div {shard}").alias("shard"), (F.col("slot") % shard * 2 * length).alias("offset"),
                         "doc_id", "part", "tokens").repartitionByRange("slot").sortWithinPartitions("slot")


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shards(ordered: DataFrame, folder: str) -> DataFrame:
    """Write the sequences of ``in_training_order`` as one file of records per shard; returns (shard, first_slot, records).

    ``folder`` has to be shared by all executors. A shard's file appears under its name when it
    is complete. A task that runs again writes the same bytes, so a lost executor leaves
    no gap and no half file. All shards but the last are equally long.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = _filesystem(folder.rstrip("/"))
        filesystem.create_dir(inner, recursive=True)
        shard, out, written = None, None, 0

        def close() -> pa.RecordBatch:
            out.close()
            filesystem.move(part, f"{inner}/{_shard_name(shard)}")
            return pa.RecordBatch.from_pydict({"shard": [shard], "first_slot": [first], "records": [written]})

        for batch in batches:
            for now, slot, tokens in zip(*(batch.column(c) for c in ("shard", "slot", "tokens")), strict=True):
                if now.as_py() != shard:
                    if out:
                        yield close()
                    shard, first, written = now.as_py(), slot.as_py(), 0
                    part = f"{inner}/.{_shard_name(shard)}.{os.urandom(8).hex()}"
                    out = filesystem.open_output_stream(part)
                out.write(tokens.as_buffer())
                written += 1
        if out:
            yield close()

    # Equal shard numbers share a partition, so one task writes a shard from end to end.
    whole = ordered.select("shard", "slot", "tokens").repartitionByRange("shard").sortWithinPartitions("slot")
    return materialize(whole.mapInArrow(write, "shard long, first_slot long, records long"), "shards")


def read_shards(folder: str, slot: int = 0, length: int = LENGTH, shard: int = SHARD) -> Iterator[np.ndarray]:
    """Token ids of each sequence from ``slot`` on, in training order; ``length`` and ``shard`` as the shards were written."""
    from pyarrow import fs

    filesystem, inner = _filesystem(folder.rstrip("/"))
    number, skip = divmod(slot, shard)
    while filesystem.get_file_info(path := f"{inner}/{_shard_name(number)}").type == fs.FileType.File:
        with filesystem.open_input_file(path) as file:
            file.seek(skip * 2 * length)
            while record := file.read(2 * length):
                yield np.frombuffer(record, np.uint16)
        number, skip = number + 1, 0


def training_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences in training order."""
    return in_training_order(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
