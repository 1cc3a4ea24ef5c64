"""Byte-level BPE: texts to token ids and back, over a public rank file."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.text import small_batches, utf8
from gridlens.session import ship_package

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longest piece merged in padded matrices; a longer one is merged alone.
MATRIX_WIDTH = 256
# Pieces whose ids a worker remembers before it starts over.
REMEMBERED = 200_000
_NONE = np.int64(1) << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: base64 token, space, rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merger."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        keys = np.array([(a << 32) | b for a, b in pairs] or [0], np.int64)
        values = np.array(list(pairs.values()) or [_NONE], np.int64)
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int64)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for a slot one stays
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each pair's merger; a huge value where the pair does not merge."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class Codec:
    """Encodes and decodes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.bytes_of = {r: t for t, r in ranks.items()}
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def merge_rows(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Merge pieces of similar length together, one row each in a padded matrix.

        In every round each row merges its leftmost pair of minimum rank and
        closes the gap; rows without a pair left are taken out.
        """
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, np.int64)
        ids[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), _NONE)
        inner = filled[:, 1:]
        ranks[:, :-1][inner] = self.pairs.merged(ids[:, :-1][inner], ids[:, 1:][inner])
        rows, out = np.arange(len(pieces)), [()] * len(pieces)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == _NONE
            if done.any():
                for row, own, n in zip(rows[done].tolist(), ids[done].tolist(), lengths[done].tolist()):
                    out[row] = tuple(own[:n])
                left = ~done
                rows, ids, ranks, lengths, at, best = (x[left] for x in (rows, ids, ranks, lengths, at, best))
                if not len(rows):
                    break
                width = int(lengths.max())
                ids, ranks = ids[:, :width], ranks[:, :width]
            each = np.arange(len(rows))
            ids[each, at] = best
            column = np.arange(width - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, column + (column >= at[:, None]), 1)
            lengths, width = lengths - 1, width - 1
            right = at + 1 < lengths
            ranks[each, np.minimum(at, width - 1)] = _NONE
            ranks[each[right], at[right]] = self.pairs.merged(best[right], ids[each[right], at[right] + 1])
            before = at > 0
            ranks[each[before], at[before] - 1] = self.pairs.merged(ids[each[before], at[before] - 1], best[before])
        return out

    def merge_long(self, piece: bytes) -> tuple[int, ...]:
        """The same merges for one long piece, with a heap over linked neighbours."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        first = self.pairs.merged(ids[:-1], ids[1:])
        ids, n = ids.tolist(), len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first.tolist()) if r != _NONE]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            rank = self.ranks.get(self.bytes_of[ids[i]] + self.bytes_of[ids[j]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                push(i, k)
            if before[i] >= 0:
                push(before[i], i)
        return tuple(x for x in ids if x >= 0)

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces and remember their ids."""
        rest: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = (whole,)
            elif len(raw) > MATRIX_WIDTH:
                self.known[piece] = self.merge_long(raw)
            else:
                rest.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for group in rest.values():
            for start in range(0, len(group), 16384):
                part = group[start:start + 16384]
                self.known.update(zip((p for p, _ in part), self.merge_rows([r for _, r in part])))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text, special tokens' strings being ordinary text."""
        pieces = [self.split(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(set(chain.from_iterable(pieces)) - self.known.keys())
        ids_of = self.known.__getitem__
        return [np.fromiter(chain.from_iterable(map(ids_of, p)), np.int32) for p in pieces]


_CODECS: dict[str, Codec] = {}


def _codec(ranks, key: str, pattern: str) -> Codec:
    """The worker's codec, built once per rank file and pattern."""
    if (key, pattern) not in _CODECS:
        _CODECS[key, pattern] = Codec(ranks.value, pattern)
    return _CODECS[key, pattern]


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", out_col: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """All columns of ``docs`` and ``out_col``, the token ids of the whole text.

    ``rank_file`` is read where the job starts and handed to the workers; its
    size is that of the vocabulary. Null and empty texts give an empty list. A
    column of the same name is replaced. Texts of any length are encoded whole.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    docs = docs.drop(out_col)
    at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(out_col, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, rank_file, pattern)
        for batch in small_batches(batches):
            ids = codec.encode_all([t.decode("utf-8", "replace") for t in utf8(batch.column(at))])
            offsets = np.cumsum([0] + [len(x) for x in ids], dtype=np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out_col])

    return docs.mapInArrow(run, schema)


def _joined(ids: np.ndarray, tokens: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The bytes of all ``ids`` one after another, and where each id's bytes end."""
    flat, start, size = tokens
    lengths = size[ids]
    if len(ids) and lengths.min() < 0:
        raise KeyError(f"unknown token id {ids[lengths.argmin()]}")
    ends = np.cumsum(lengths)
    at = np.repeat(start[ids] - ends + lengths, lengths)
    at += np.arange(len(at))
    return flat[at].tobytes(), ends


def decode(ids: Column, spark, rank_file: str) -> Column:
    """The bytes that a column of token ids stands for; null gives null, an unknown id fails."""
    ship_package(spark)
    ranks = sorted((rank, token) for token, rank in read_ranks(rank_file).items())
    size = np.full(ranks[-1][0] + 1, -1, np.int64)
    size[[rank for rank, _ in ranks]] = [len(token) for _, token in ranks]
    flat = np.frombuffer(b"".join(token for _, token in ranks), np.uint8)
    tokens = spark.sparkContext.broadcast((flat, np.cumsum(np.maximum(size, 0)) - size, size))

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(column), 64):  # bounds the positions held at once
            part = column.slice(start, 64)
            joined, ends = _joined(part.flatten().to_numpy(), tokens.value)
            ends = np.append(ends, 0)  # read where no id precedes
            stops = ends[np.cumsum(part.value_lengths().fill_null(0).to_numpy()) - 1].tolist()
            texts.extend(joined[a:b] if known else None
                         for a, b, known in zip([0, *stops], stops, part.is_valid().to_pylist()))
        return pa.array(texts, pa.binary())

    return run(ids)
