"""Subword encoding and decoding with the pieces of a SentencePiece model.

A text is cut into the pieces with the highest sum of log scores (Viterbi over
a double-array trie). White space is part of the pieces, marked by U+2581 in
the model; characters without a piece become byte pieces, so decoding gives
back every text exactly.

No piece has a space after another character, so each word is encoded by
itself. The distinct words of a slice of texts are encoded together, one
character position of all words at a time.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm.words import _BYTE, run_hashes, text_slices

MODEL = "piece_bpe_32k.model"
_MARK = "▁"
# Bytes encoded at a time: the more, the fewer words are met again in the next slice. A task takes about a hundred times
# as much memory, which its Python worker keeps for later tasks.
SLICE = 1 << 19


class DoubleArrayTrie:
    """Byte strings and their values: node n goes on with byte b at base[n] + b if check says so."""

    def __init__(self, entries: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        value = {}
        for key, number in entries.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            value[node] = number
        size = 8 * len(children) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        taken, place, gap, front = bytearray(size), {0: 0}, 1, 1
        taken[0] = 1
        order = [0]
        for node in order:  # parents before children; single children fill gaps, larger sets go to the front
            found = sorted(children[node])
            if not found:
                continue
            if len(found) == 1:
                while taken[gap] or gap < found[0] + 1:
                    gap += 1
                base = gap - found[0]
            else:
                base = front
                while any(taken[base + b] for b in found):
                    base += 1
                front = base
            self.base[place[node]] = base
            for b in found:
                taken[base + b] = 1
                self.check[base + b] = place[node]
                place[children[node][b]] = base + b
                order.append(children[node][b])
        for node, number in value.items():
            self.value[place[node]] = number

    def step(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node of each, or -1."""
        to = self.base[node] + byte
        return np.where(self.check[to] == node, to, -1)


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log scores of pieces; a model that only ranks its pieces gets those of Zipf's law."""
    if not (len(scores) > 1 and (scores == np.round(scores)).all() and np.median(np.diff(np.sort(scores))) == 1):
        return scores
    order = np.empty(len(scores), np.int64)
    order[np.argsort(-scores, kind="stable")] = np.arange(len(scores))
    share = 1 / (order + 2.7)
    return np.log(share / share.sum())


@dataclass(frozen=True)
class UnigramModel:
    trie: DoubleArrayTrie
    score: np.ndarray  # by piece id
    bytes_id: np.ndarray  # piece id of each byte
    text: np.ndarray  # bytes of all pieces, joined
    start: np.ndarray  # where each piece's bytes begin

    @classmethod
    def of(cls, pieces: list[tuple[str, float, str]]) -> UnigramModel:
        """From (piece, score, kind) by id; kind is "normal", "byte" (named like <0x0A>) or "other"."""
        raw, bytes_id = [], np.zeros(256, np.int64)
        for k, (piece, _, kind) in enumerate(pieces):
            if kind == "byte":
                bytes_id[int(piece[3:5], 16)] = k
            raw.append(bytes([int(piece[3:5], 16)]) if kind == "byte" else piece.replace(_MARK, " ").encode() if kind == "normal" else b"")
        normal = np.array([k for k, p in enumerate(pieces) if p[2] == "normal"], np.int64)
        score = np.full(len(pieces), -np.inf)
        score[normal] = log_scores(np.array([pieces[k][1] for k in normal]))
        return cls(DoubleArrayTrie({raw[k]: k for k in normal.tolist()}), score, bytes_id, np.frombuffer(b"".join(raw), np.uint8),
                   np.concatenate([[0], np.cumsum([len(r) for r in raw])]))

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        kind = lambda k: "byte" if model.is_byte(k) else "other" if model.is_control(k) or model.is_unknown(k) or model.is_unused(k) else "normal"
        return cls.of([(model.id_to_piece(k), model.get_score(k), kind(k)) for k in range(model.get_piece_size())])

    def _best_pieces(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number per word) of the best path through each word; all have similar lengths."""
        count, width = len(start), int(length.max())
        grid = np.zeros((count, width + 1), np.int64)
        inside = np.arange(width)[None] < length[:, None]
        grid[:, :width][inside] = data[(start[:, None] + np.arange(width))[inside]]
        best = np.full((count, width + 1), -np.inf)
        best[:, 0] = 0
        came, piece = np.zeros((count, width + 1), np.int64), np.full((count, width + 1), -1)
        unknown = self.score[np.isfinite(self.score)].min() - 10
        size = np.where(grid >= 0xF0, 4, np.where(grid >= 0xE0, 3, np.where(grid >= 0xC0, 2, 1)))
        for at in range(width):
            word = np.flatnonzero((best[:, at] > -np.inf) & (at < length))
            if not len(word):
                continue
            to, value = at + size[word, at], best[word, at] + unknown
            better = value > best[word, np.minimum(to, width)]
            w, t = word[better], np.minimum(to, width)[better]
            best[w, t], came[w, t], piece[w, t] = value[better], at, -1
            node = np.zeros(len(word), np.int64)
            for end in range(at, width):
                node = self.trie.step(node, grid[word, end])
                on = (node >= 0) & (end < length[word])
                word, node = word[on], node[on]
                if not len(word):
                    break
                found = self.trie.value[node]
                value = np.where(found >= 0, best[word, at] + self.score[found], -np.inf)
                better = value > best[word, end + 1]
                w = word[better]
                best[w, end + 1], came[w, end + 1], piece[w, end + 1] = value[better], at, found[better]
        # Walk back from the ends; characters without a piece give one id for each byte.
        at, word, steps = length.copy(), np.arange(count), []
        while len(word):
            before, found = came[word, at], piece[word, at]
            known = found >= 0
            steps.append((word[known], at[known], found[known]))
            for k in range(int((at - before)[~known].max(initial=0))):
                more = ~known & (before + k < at)
                steps.append((word[more], before[more] + k + 1, self.bytes_id[grid[word[more], before[more] + k]]))
            at, word = before[before > 0], word[before > 0]
        word, at, ids = (np.concatenate(x) for x in zip(*steps, strict=True))
        return ids[np.lexsort((at, word))], np.bincount(word, minlength=count)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, where each text's begin). Texts that aren't empty get a space in front."""
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        cut = np.ones(len(data), bool)
        cut[1:] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] == 10) | (data[:-1] == 10)
        cut[offsets[:-1][full]] = True
        start = np.flatnonzero(cut)
        stop = np.append(start[1:], len(data))
        _, first, which = np.unique(run_hashes(_BYTE[data], start, stop, 0x9E3779B97F4A7C15), return_index=True, return_inverse=True)
        begin, length = start[first], (stop - start)[first]
        # Words of similar length share a grid, so one very long word costs no more than itself.
        group = np.ceil(np.log2(length + 1)).astype(np.int64)
        ids, counts, order = [], np.zeros(len(first), np.int64), []
        for g in np.unique(group):
            every = np.flatnonzero(group == g)
            for part in np.array_split(every, max(1, len(every) * (1 << int(g)) >> 21)):
                found, n = self._best_pieces(data, begin[part], length[part])
                ids.append(found)
                counts[part] = n
                order.append(part)
        order = np.concatenate(order)
        place = np.zeros(len(first), np.int64)
        place[order] = np.cumsum(counts[order]) - counts[order]
        each = counts[which]
        ends = np.cumsum(each)
        at = np.arange(ends[-1]) + np.repeat(place[which] - (ends - each), each)
        words_before = np.searchsorted(start, offsets)
        return np.concatenate(ids).astype(np.int32)[at], np.concatenate([[0], ends])[words_before]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of all texts, where each text's begin), without the space in front."""
        size = np.diff(self.start)[ids]
        ends = np.cumsum(size)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[:-1][ids] - (ends - size), size)
        data, offsets = self.text[at], np.concatenate([[0], ends])[offsets]
        full = np.diff(offsets) > 0
        return np.delete(data, offsets[:-1][full]), offsets - np.concatenate([[0], np.cumsum(full)])


def _with_nulls(made: pa.Array, texts: pa.Array) -> pa.Array:
    return made if not texts.null_count else pa.compute.if_else(texts.is_valid(), made, pa.scalar(None, made.type))


def encode(text: Column, model: UnigramModel) -> Column:
    """Piece ids of each text as an array of int; null for null."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [model.encode(data, offsets) for _, _, data, offsets in text_slices(texts, SLICE)]
        lists = [pa.ListArray.from_arrays(pa.array(o.astype(np.int32)), pa.array(i)) for i, o in parts]
        return _with_nulls(pa.concat_arrays([*lists, pa.array([], pa.list_(pa.int32()))]), texts)

    return ids(text)


def decode(ids: Column, model: UnigramModel) -> Column:
    """The text of each array of piece ids; null for null."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(lists), 512):
            part = lists.slice(first, 512)
            sizes = np.nan_to_num(pa.compute.list_value_length(part).to_numpy(zero_copy_only=False)).astype(np.int64)
            data, offsets = model.decode(part.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))
            out.append(pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())))
        return _with_nulls(pa.concat_arrays([*out, pa.array([], pa.string())]), lists)

    return text(ids)


def load_model(path: str | None = None) -> UnigramModel:
    """The model at ``path``, or the standard one in the folder that TOKENIZER_DIR names."""
    return UnigramModel.load(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document and whether they decode to the very same text."""
    model = load_model()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = docs.withColumn("ids", encode(F.col("text"), model))
    return coded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids",
                        decode(F.col("ids"), model).eqNullSafe(F.col("text")).alias("exact"))
