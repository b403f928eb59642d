"""Hashes of every word, word window and line of a batch of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All texts of a batch are hashed together with numpy:
a Rabin-Karp prefix sum over the bytes gives the hash of any word, and a second
one over the words gives the hash of any window of words. Each sum is taken modulo 2**64, where some
regular patterns cancel out, and modulo a prime, where they don't.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; a longer text is hashed alone.
SLICE_BYTES = 1_000_000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


_PRIME = (1 << 31) - 1


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64 and a prime, extended on demand."""

    def __init__(self, base: int):
        self.bases = [base, pow(base, -1, 1 << 64), base % _PRIME, pow(base, -1, _PRIME)]
        self.powers = [np.ones(1, dtype=np.uint64)] * 4

    def get(self, n: int) -> list[np.ndarray]:
        """Powers up and down modulo 2**64, then up and down modulo the prime."""
        while len(self.powers[0]) < n:
            size = len(self.powers[0])
            for i, base in enumerate(self.bases):
                modulus = 1 << 64 if i < 2 else _PRIME
                more = self.powers[i] * np.uint64(pow(base, size, modulus))
                self.powers[i] = np.concatenate([self.powers[i], more if i < 2 else more % np.uint64(_PRIME)])
        return self.powers


_OVER_BYTES = _Powers(0xD6E8FEB86659FD93)
_OVER_WORDS = _Powers(0xA0761D6478BD642F)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 powers: _Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for every span; equal spans hash alike."""
    up, down, prime_up, prime_down = powers.get(len(values) + 1)
    prime = np.uint64(_PRIME)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    first = (sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)
    # Sums of numbers below 2**31 stay below 2**64.
    np.cumsum((values >> np.uint64(33)) * prime_up[:len(values)] % prime, out=sums[1:])
    second = (sums[ends] - sums[starts]) % prime * prime_down[starts] % prime
    return mixed(first ^ mixed(second))


class TextSlice:
    """Words of several texts, in order.

    ``data`` holds the bytes of all texts, ``bounds`` where each text begins
    (and the last ends) in it, ``starts`` and ``ends`` the byte span of each
    word, ``offsets`` the number of its first word for each text (and the total),
    ``words`` the hash of each word.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data, self.bounds = data, bounds
        self._values = _LOWER_VALUES if lower else _BYTE_VALUES
        inside = ~_WHITE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        self.words = self.byte_spans(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def byte_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ascending byte spans, some megabytes at a time."""
        out = np.empty(len(starts), dtype=np.uint64)
        lo = 0
        while lo < len(starts):
            at = starts[lo]
            hi = max(lo + 1, int(np.searchsorted(ends, at + SLICE_BYTES, "right")))
            out[lo:hi] = _span_hashes(self._values[self.data[at:ends[hi - 1]]],
                                      starts[lo:hi] - at, ends[lo:hi] - at, _OVER_BYTES)
            lo = hi
        return out

    @property
    def text_of_word(self) -> np.ndarray:
        """Number of the text that holds each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words of one text."""
        n = len(self.words) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        text = self.text_of_word
        at = np.flatnonzero(text[:n] == text[size - 1:])
        return at, self.spans(at, at + size)

    def spans(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the word sequence from word ``first`` up to word ``end``."""
        return _span_hashes(self.words, first, end, _OVER_WORDS)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        starts, sizes = self.starts[keep], (self.ends - self.starts)[keep] + 1
        places = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts - places[:-1], sizes) + np.arange(places[-1])
        out = np.append(self.data, np.uint8(32))[at]
        out[places[1:] - 1] = 32
        bounds = places[np.concatenate([[0], np.cumsum(keep)])[self.offsets]]
        # Each text but an empty one ends in a space too many.
        texts = [out[a:max(a, b - 1)].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(texts, pa.binary()).cast(pa.string())

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of every line that holds a word."""
        after = np.flatnonzero(self.data == 10) + 1
        starts = np.union1d(self.bounds[:-1], after)
        starts = starts[starts < len(self.data)]
        ends = np.append(starts, len(self.data))[1:]
        ends = ends - ((self.data[ends - 1] == 10) & (ends > starts))
        full = np.searchsorted(self.starts, starts) < np.searchsorted(self.starts, ends)
        text = np.searchsorted(self.bounds, starts, "right") - 1
        return text[full], self.byte_spans(starts[full], ends[full])

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes of each text."""
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def text_slices(batch: pa.RecordBatch, column: str = "text", lower: bool = False
                ) -> Iterator[tuple[pa.RecordBatch, TextSlice]]:
    """Cut a batch into runs of rows of some megabytes with their hashed words.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
        yield (batch.slice(lo, hi - lo),
               TextSlice(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], lower))
        lo = hi


def repeated_in_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: how often its text holds it, and whether this is a later one."""
    keys = mixed(hashes + mixed(text.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True,
                                          return_counts=True)
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    return counts[inverse], later


def record_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches from dictionaries of equally long columns."""
    for columns in rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], type=f.type) for f in schema], schema=schema)
