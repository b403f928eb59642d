"""Encode texts with a byte-level BPE rank file, and decode them again.

Reads the rank files of the tiktoken library: a token's bytes in base 64 and its rank, which
is also its id. A text is split by a pattern, and each piece is merged by itself.

Pieces that a worker hasn't met yet are merged together, in padded numpy matrices of similar
length with a row for each piece. In every round each row merges its leftmost pair of lowest
rank, so all rows become one symbol shorter; rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tradelens.llm.bpe import read_definition

#: Splits a text into contractions, words, numbers, other characters and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Widths of the matrices; a longer piece is merged by itself.
WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
#: Pieces merged in one matrix.
MATRIX_ROWS = 20_000
#: Distinct pieces whose tokens a worker remembers before it starts afresh.
REMEMBERED_PIECES = 300_000
#: Bytes of input after which a worker hands on what it has made.
SLICE_BYTES = 2_000_000
_NEVER = np.int32(2**31 - 1)


class PairTable:
    """A hash table from pairs of tokens to the token that they merge into."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        size = 1 << (4 * len(pairs) + 1).bit_length()
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.keys = np.full(size, -1, np.int64)
        self.merged = np.full(size, _NEVER, np.int32)
        slot = self._slots(pairs)
        while len(pairs):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[free]
            placed = self.keys[slot] == pairs
            self.merged[slot[placed]] = merged[placed]
            pairs, merged, slot = pairs[~placed], merged[~placed], (slot[~placed] + 1) % size

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into; a high number where there is none."""
        pairs = (left.astype(np.int64) << 32) | right
        slot = self._slots(pairs)
        keys, found = self.keys[slot], self.merged[slot]
        missed = np.flatnonzero((keys != pairs) & (keys != -1))
        found[keys != pairs] = _NEVER
        slot = slot[missed]
        while len(missed):
            slot = (slot + 1) % len(self.keys)
            keys = self.keys[slot]
            hit = keys == pairs[missed]
            found[missed[hit]] = self.merged[slot[hit]]
            on = ~hit & (keys != -1)
            missed, slot = missed[on], slot[on]
        return found


def _newer_characters(name: str) -> set[str]:
    """Characters that the regex module counts to a class and the tiktoken library doesn't.

    The two follow different versions of Unicode.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([b]): b for b in range(256)}
    theirs = tiktoken.Encoding("class", pat_str=name, mergeable_ranks=single, special_tokens={})
    return set(regex.findall(name, every)).difference(theirs.decode(theirs.encode_ordinary(every)))


class Ranks:
    """The tokens of a rank file, and how they merge."""

    def __init__(self, definition: str, pattern: str = SPLIT_PATTERN):
        lines = map(str.split, filter(None, definition.splitlines()))
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        ids = self.ids.get
        parts = [(a, b, rank) for token, rank in self.ids.items() for cut in range(1, len(token))
                 if (a := ids(token[:cut])) is not None and (b := ids(token[cut:])) is not None]
        left, right, merged = np.array(parts or [(0, 0, 0)][:0], np.int64).reshape(-1, 3).T
        self.pairs = PairTable((left << 32) | right, merged.astype(np.int32))
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.pattern, self.exact_pattern, self.newer = pattern, pattern, set()
        for name in (r"\p{L}", r"\p{N}"):
            newer = _newer_characters(name)
            if newer:
                self.exact_pattern = self.exact_pattern.replace(name, f"[{name}--[{''.join(sorted(newer))}]]")
                self.newer |= newer

    def merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes, as 32-bit integers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        filled = np.arange(width) < sizes[:, None]
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        # The pair that begins at each symbol; those that reach into the padding never merge.
        ranks = np.full(filled.shape, _NEVER, np.int32)
        whole = filled[:, 1:]
        ranks[:, :-1][whole] = self.pairs.find(ids[:, :-1][whole], ids[:, 1:][whole])
        out: list[bytes] = [b""] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(row)), at]
            done = lowest == _NEVER
            if done.any():
                for i, symbols, size in zip(row[done], ids[done], sizes[done], strict=True):
                    out[i] = symbols[:size].tobytes()
                ids, ranks, row, sizes, at, lowest = (
                    x[~done] for x in (ids, ranks, row, sizes, at, lowest))
                if not len(row):
                    break
            each = np.arange(len(row))
            ids[each, at] = lowest
            # Close the gap that the right symbol of the pair leaves.
            stay = np.arange(ids.shape[1]) != (at + 1)[:, None]
            ids = ids[stay].reshape(len(row), -1)
            ranks = ranks[stay].reshape(len(row), -1)
            sizes = sizes - 1
            ranks[each, at] = _NEVER
            after, before = np.flatnonzero(at + 1 < sizes), np.flatnonzero(at > 0)
            for rows, first in ((after, at[after]), (before, at[before] - 1)):
                ranks[rows, first] = self.pairs.find(ids[rows, first], ids[rows, first + 1])
        return out

    def merge_long(self, piece: bytes) -> bytes:
        """Token ids of one long piece; the time grows little faster than its length."""
        size = len(piece)
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ids = self.ids.get

        def offer(start: int) -> None:
            middle = end[start]
            if middle < size:
                rank = ids(piece[start:end[middle]])
                if rank is not None:
                    heapq.heappush(waiting, (rank, start, end[middle]))

        waiting: list[tuple[int, int, int]] = []
        for start in range(size - 1):
            offer(start)
        while waiting:
            _, start, stop = heapq.heappop(waiting)
            middle = end[start]
            # Pairs that an earlier merge has changed are out of date.
            if middle is None or middle >= size or end[middle] != stop:
                continue
            end[start], end[middle] = stop, None
            if stop < size:
                before[stop] = start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
        out, start = [], 0
        while start < size:
            out.append(self.ids[piece[start:end[start]]])
            start = end[start]
        return np.array(out, np.int32).tobytes()

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as 32-bit integers."""
        out: list[bytes | None] = [None] * len(pieces)
        by_width: dict[int, list[int]] = {width: [] for width in WIDTHS}
        for i, piece in enumerate(pieces):
            whole = self.ids.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > WIDTHS[-1]:
                out[i] = self.merge_long(piece)
            else:
                by_width[next(w for w in WIDTHS if len(piece) <= w)].append(i)
        for width, rows in by_width.items():
            for lo in range(0, len(rows), MATRIX_ROWS):
                part = rows[lo:lo + MATRIX_ROWS]
                for i, ids in zip(part, self.merge_rows([pieces[i] for i in part], width), strict=True):
                    out[i] = ids
        return out


class Encoder:
    """Encodes texts, remembering the tokens of the pieces it has met."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(ranks.pattern).findall

    def encode(self, texts: list[str | None]) -> pa.Array:
        """Token ids of each text."""
        newer, exact = self.ranks.newer, self.ranks.exact_pattern
        split = [[] if not text else self.split(text) if newer.isdisjoint(text)
                 else regex.findall(exact, text, regex.V1) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = set().union(*split)
        fresh = list(new)
        self.known.update(zip(fresh, self.ranks.encode_pieces([p.encode() for p in fresh]), strict=True))
        known = self.known.__getitem__
        ids = [b"".join(map(known, pieces)) for pieces in split]
        bounds = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.int32))


def _with_column(table: DataFrame, source: str, target: T.StructField,
                 make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Add a column made from another one, a slice of some megabytes at a time."""
    kept = table.drop(target.name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(source)
            length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
            ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            lo = 0
            while lo < len(batch):
                most = (ends[lo - 1] if lo else 0) + SLICE_BYTES
                hi = max(lo + 1, int(np.searchsorted(ends, most, "right")))
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, make(part.column(source))],
                                                 names=[*part.schema.names, target.name])
                lo = hi

    return kept.mapInArrow(run, T.StructType([*kept.schema, target]))


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """The documents' columns plus ``tokens``: the ids of each text, an array of integers.

    ``rank_file`` is a path on this machine or any path that Spark reads. There are no special
    tokens: their strings are ordinary text. A null or empty text gives an empty array; an
    existing ``tokens`` column is replaced; repeated rows are encoded alike; an empty table
    gives an empty result.
    """
    spark = documents.sparkSession
    # What workers remember of pieces hangs on the broadcast value and goes with it.
    encoder = spark.sparkContext.broadcast(_Shared(Ranks(read_definition(spark, rank_file))))
    return _with_column(documents, "text", T.StructField("tokens", T.ArrayType(T.IntegerType())),
                        lambda texts: encoder.value.encoder().encode(texts.to_pylist()))


def decode_tokens(documents: DataFrame, rank_file: str) -> DataFrame:
    """The documents' columns plus ``decoded``: the bytes that the ids in ``tokens`` stand for.

    Null or no tokens give no bytes; an existing ``decoded`` column is replaced.
    """
    spark = documents.sparkSession
    tokens = spark.sparkContext.broadcast(Ranks(read_definition(spark, rank_file)).tokens)

    def decode(rows: pa.Array) -> pa.Array:
        token = tokens.value.__getitem__
        return pa.array([b"".join(map(token, row or ())) for row in rows.to_pylist()], pa.binary())

    return _with_column(documents, "tokens", T.StructField("decoded", T.BinaryType()), decode)


class _Shared:
    """Ranks on their way to the workers, where an encoder is made of them once."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self._encoder: Encoder | None = None

    def encoder(self) -> Encoder:
        if self._encoder is None:
            self._encoder = Encoder(self.ranks)
        return self._encoder
