"""Encode texts with a word-ending BPE vocabulary, and decode them again.

Reads the ``tokenizer.json`` files of the tokenizers library that lower-case a text,
split it into letters, digits and other characters, and merge byte symbols with an
end-of-word suffix.

A text's distinct words are encoded together. Sorted, they are the leaves of a trie in
depth-first order: each word shares a path with the word before it. Along a path, every
prefix has exactly one last token, the one that fits the last token of what precedes it,
so a shared prefix is worked out once, and a word's tokens are read back from its end.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Distinct words whose tokens a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Bytes of text after which a worker hands on what it has encoded.
OUTPUT_BYTES = 2_000_000
_NEVER = 1 << 30


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, merges and splitting rule of a tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split).findall
        self.specials = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)").split
        self.special_pieces = {" " + t: array("I", [i]).tobytes() for t, i in self.special.items()}
        self.symbols = dict(enumerate(_byte_symbols()))
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            both = self.ids[left], self.ids[right]
            self.rank[both] = rank
            self.parts.setdefault(self.ids[left + right], (*both, rank))
        # Symbols of each token without the suffix, and the most of any token with the same last three.
        self.sizes = {i: len(t.removesuffix(self.suffix)) for t, i in self.ids.items()}
        self._fit: dict[tuple[int, int], bool] = {}
        # Tokens that merging their own symbols doesn't give never stand in a text.
        whole = {i for i in self.ids.values() if i not in self.parts}
        for token, (a, b, _) in sorted(self.parts.items(), key=lambda part: part[1][2]):
            if a in whole and b in whole and self._meeting(a, b) == (a, b):
                whole.add(token)
        self.ids = {t: i for t, i in self.ids.items() if i in whole}
        self.reach: dict[str, int] = {}
        for token, i in self.ids.items():
            if self.sizes[i] > 2:
                ending = token[self.sizes[i] - 3:]
                self.reach[ending] = max(self.reach.get(ending, 0), self.sizes[i])

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at a token's left (0) or right (1) edge while it is being merged.

        Each symbol comes with the rank of the merge that ends it, from the first symbol on.
        """
        edge, ends = [], _NEVER
        while True:
            edge.append((token, ends))
            if token not in self.parts:
                return edge[::-1]
            ends = self.parts[token][2]
            token = self.parts[token][side]

    def _meeting(self, a: int, b: int) -> tuple[int, int] | None:
        """The first symbols that merge across the border of two adjacent tokens, if any do."""
        left, right = self._edge(a, 1), self._edge(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.rank.get((x, y), _NEVER)
            # Of equal merges the leftmost goes first.
            if rank < x_ends and rank <= y_ends and rank < _NEVER:
                return x, y
            if x_ends == y_ends == _NEVER:
                return None
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves token ``a`` followed by token ``b`` as they are."""
        known = self._fit.get((a, b))
        if known is None:
            if len(self._fit) > REMEMBERED_WORDS:
                self._fit.clear()
            known = self._fit[a, b] = self._meeting(a, b) is None
        return known

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct piece, given in byte symbols, as 32-bit integers."""
        ids, fits, fit = self.ids.get, self.fits, self._fit.get
        sizes, reach, suffix = self.sizes, self.reach.get, self.suffix
        found, last, before = {}, [-1], ""
        for piece in sorted(set(pieces)):
            size = len(piece)
            shared = 0
            for x, y in zip(before, piece, strict=False):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(len(last), size + 1):
                # The word's last step is its own: there the suffix belongs to the last symbol.
                text = piece[:end] if end < size else piece + suffix
                for start in range(max(0, end - reach(text[end - 3:], 2)), end):
                    token = ids(text[start:])
                    if token is not None:
                        if start == 0:
                            break
                        pair = last[start], token
                        fine = fit(pair)
                        if fits(*pair) if fine is None else fine:
                            break
                else:
                    raise ValueError(f"the vocabulary has no token for the end of {text!r}")
                last.append(token)
            tokens, end = [], size
            while end:
                tokens.append(last[end])
                end -= sizes[last[end]]
            last.pop()
            found[piece] = array("I", tokens[::-1]).tobytes()
            before = piece[:-1]
        return found

    def split_word(self, word: str) -> list[str]:
        """Pieces of one white-space-free stretch, in byte symbols; special tokens begin with a space."""
        out: list[str] = []
        for part in self.specials(word) if "<" in word else (word,):
            if part in self.special:
                out.append(" " + part)
                continue
            # Lower case of single characters: a sigma at a word's end is one like any other.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out.extend(p.encode().decode("latin-1").translate(self.symbols)
                       for p in self.pieces(part))
        return out


class Encoder:
    """Encodes texts, remembering the tokens of the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[bytes, bytes] = {}
        self.pieces = dict(vocabulary.special_pieces)

    def forget(self) -> None:
        """Free what is remembered of words."""
        self.known.clear()
        self.pieces = dict(self.vocabulary.special_pieces)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        words = [text.split() for text in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.forget()
            new = set().union(*words)
        # Words of the letters A to Z, in either case, are a piece each.
        split = {word: [word.lower().decode()] if word.isalpha()
                 else self.vocabulary.split_word(word.decode()) for word in new}
        self.pieces |= self.vocabulary.encode_pieces(
            {p for pieces in split.values() for p in pieces}.difference(self.pieces))
        tokens = self.pieces.__getitem__
        for word, pieces in split.items():
            self.known[word] = tokens(pieces[0]) if len(pieces) == 1 else b"".join(map(tokens, pieces))
        known = self.known.__getitem__
        return [b"".join(map(known, text)) for text in words]


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer file's text, from this machine or from any path that Spark reads."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _replace_column(table: DataFrame, source: str, target: str, kind: T.DataType, make) -> DataFrame:
    """Add a column made from another one, some megabytes at a time."""
    kept = table.drop(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo, sizes = 0, np.cumsum(
                [len(v.as_buffer() or b"") for v in batch.column(source).cast(pa.large_binary())])
            while lo < len(batch):
                most = (sizes[lo - 1] if lo else 0) + OUTPUT_BYTES
                hi = max(lo + 1, int(np.searchsorted(sizes, most, "right")))
                part = batch.slice(lo, hi - lo)
                values = part.column(source).cast(pa.large_binary()).to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns, make([v or b"" for v in values])],
                                                 names=[*part.schema.names, target])
                lo = hi

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(target, kind)]))


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The documents' columns plus ``tokens``: ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a tokenizer file. No special tokens are added, but those that
    stand in a text become their own ids. A null text gives no tokens; an existing ``tokens``
    column is replaced; repeated rows are encoded alike.
    """
    spark = documents.sparkSession
    # What workers remember of words hangs on the broadcast value and goes with it.
    encoder = spark.sparkContext.broadcast(Encoder(Vocabulary(read_definition(spark, tokenizer))))
    return _replace_column(documents, "text", "tokens", T.BinaryType(),
                           lambda texts: pa.array(encoder.value.encode(texts), pa.binary()))


def decode_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The documents' columns plus ``decoded``: the tokens of ``tokens``, one space between them.

    Null tokens give an empty text; an existing ``decoded`` column is replaced.
    """
    spark = documents.sparkSession
    tokens = spark.sparkContext.broadcast(Vocabulary(read_definition(spark, tokenizer)).tokens)

    def decode(rows: list[bytes]) -> pa.Array:
        token = tokens.value.__getitem__
        return pa.array([" ".join(map(token, array("I", row))) for row in rows], pa.string())

    return _replace_column(documents, "tokens", "decoded", T.StringType(), decode)
