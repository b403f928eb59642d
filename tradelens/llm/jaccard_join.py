"""Link texts whose sets of word shingles have a high Jaccard similarity, exactly.

Jaccard distance is a metric, but unrelated texts are all at distance 1 from one another, so
pivots only tell texts apart that share something with them. Texts therefore find their pivots
by signatures. A text's shingles are dealt into segments by hash; two texts within the allowed
distance differ in at most ``d`` segments, so among the first ``d + t`` segments of one text at
least ``t`` are the same in the other. The smallest document with a segment is the pivot of a
region, and each text goes to the regions of all its shared segments, or to none if it shares
fewer than ``t``. Linked texts thus always meet in some region.

A region is joined by itself: distances to a few of its texts rule out, by the triangle
inequality, most pairs that are too far apart, and the others are counted. A region with many
texts is cut into blocks, and each pair of blocks is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.word_hashes import TextSlice, mixed, text_slices
from tradelens.session import checkpoint_dir

SHINGLE_WORDS = 5
#: Texts are linked when 100 * shared >= SIMILAR * all of their shingles.
SIMILAR = 80
#: Shingles in a block of a region.
BLOCK_SHINGLES = 100_000
#: Texts of a region whose distances to all others are kept.
LANDMARKS = 8


def _sets(texts: TextSlice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order of both.

    A text with fewer words than a shingle has one: all its words.
    """
    at, hashes = texts.windows(words)
    text, counts = texts.text_of_word[at], np.diff(texts.offsets)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        text = np.concatenate([text, short])
        hashes = np.concatenate([hashes, texts.spans(texts.offsets[short], texts.offsets[short + 1])])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else (
        np.empty(0, np.int64))


def _spare(level: np.ndarray) -> np.ndarray:
    """Segments that linked texts share at least, for texts of about ``2 ** level`` shingles."""
    return np.maximum(2 ** level // 32, 1)


def _signatures(n_texts: int, text: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, signature and group of the segments by which texts find each other.

    Texts meet at the level (the power of two) of the larger one, so a text whose partners may
    be of the next level also takes part there. Should hashing leave a text with too few
    segments that hold a shingle, it deals its shingles out once more, until they suffice; its
    partners do so as often or take part in the dealing that sufficed for them.
    """
    sizes = np.bincount(text, minlength=n_texts)
    own = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    for up in (0, 1):
        level = own + up
        largest = np.minimum(sizes * 100 // SIMILAR, 2 ** (level + 1) - 1)
        differing = (sizes + largest) * (100 - SIMILAR) // (100 + SIMILAR)
        needed = differing + _spare(level)
        segments = np.maximum(2 ** level * 6 // 10, 1)
        left = (sizes > 0) & ((up == 0) | (sizes * 100 >= SIMILAR * 2 ** level))
        dealing = 0
        while left.any():
            rows = left[text]
            of, value = text[rows], mixed(hashes[rows] + mixed(np.full(1, dealing, np.uint64)))
            order = np.lexsort((value, of))
            of, value = of[order], value[order]
            segment = ((value >> np.uint64(32)) * segments[of].astype(np.uint64)) >> np.uint64(32)
            begins = _starts(of * (1 << 32) + segment.astype(np.int64))
            held, name = of[begins], level[of[begins]] * 64 + dealing
            signature = mixed(np.add.reduceat(mixed(value), begins)
                              + mixed((name * (1 << 32)).astype(np.uint64) + segment[begins]))
            first = _starts(held)
            number = np.arange(len(held)) - np.repeat(first, np.diff(np.append(first, len(held))))
            taken = number < needed[held]
            yield held[taken], signature[taken].view(np.int64), name[taken]
            found = np.bincount(held, minlength=n_texts)
            left &= found < needed
            dealing += 1


def _linked(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Number of the first text in each text's group of linked texts."""
    group = np.arange(n_texts)
    if not len(text):
        return group
    _, shingle = np.unique(hashes, return_inverse=True)
    begins = _starts(text)
    present, sizes = text[begins], np.diff(np.append(begins, len(text)))
    ends, marked = begins + sizes, np.zeros(shingle.max() + 1, np.int32)
    label = np.arange(len(present))
    landmarks: list[np.ndarray] = []
    for i in range(len(present) - 1):
        near = label != label[i]
        near[:i + 1] = False
        near &= (100 * np.minimum(sizes, sizes[i]) >= SIMILAR * np.maximum(sizes, sizes[i]))
        for away in landmarks:
            near &= np.abs(away - away[i]) <= 1 - SIMILAR / 100 + 1e-9
        if not near.any():
            continue
        mine = shingle[begins[i]:ends[i]]
        marked[mine] = 1
        shared = np.add.reduceat(marked[shingle], begins)
        marked[mine] = 0
        union = sizes + sizes[i] - shared
        if len(landmarks) < LANDMARKS:
            landmarks.append(1 - shared / union)
        for other in np.unique(label[near & (100 * shared >= SIMILAR * union)]):
            low, high = sorted((label[i], other))
            label[label == high] = low
    group[present] = present[label]
    return group


def _map_sets(table: DataFrame, schema: str, words: int, make) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, lower=True):
                yield from make(rows, *_sets(texts, words))

    return table.mapInArrow(run, schema)


def similar_groups(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows of (doc_id, n_shingles, component_id), one for each document.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included.
    Shingles are of ``words`` words with the letters A to Z in lower case. A text without words,
    or a null one, has no shingles and no links. A row with a null doc_id has no links and a
    null component; rows that share a doc_id share a component.
    """
    texts = documents.select("doc_id", "text")
    key = dict(texts.dtypes)["doc_id"]

    def measure(rows: pa.RecordBatch, text: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = _starts(text)
        content = np.zeros((2, len(rows)), np.uint64)
        for k in range(2 if len(text) else 0):
            content[k, text[begins]] = np.add.reduceat(mixed(hashes + np.uint64(k)), begins)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.bincount(text, minlength=len(rows)), pa.int64()),
             *(pa.array(c.view(np.int64), pa.int64()) for c in content)],
            names=["doc_id", "n_shingles", "set_a", "set_b"])

    def sign(rows: pa.RecordBatch, text: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for of, signature, name in _signatures(len(rows), text, hashes):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(of)), pa.array(signature),
                 pa.array(name, pa.int32())], names=["doc_id", "signature", "dealing"])

    checkpoint_dir(documents.sparkSession)
    measured = _map_sets(texts, f"doc_id {key}, n_shingles long, set_a long, set_b long", words,
                         measure).checkpoint()
    usable = measured.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = usable.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = usable.join(firsts, same).where("doc_id <> first").select("doc_id", "first")

    signed = _map_sets(texts.where("doc_id is not null"),
                       f"doc_id {key}, signature long, dealing int", words, sign)
    alike = Window.partitionBy("signature")
    shared = (signed.select("doc_id", "dealing", F.min("doc_id").over(alike).alias("region"),
                            F.max("doc_id").over(alike).alias("last")).where("region <> last"))
    least = F.greatest(F.floor(F.pow(F.lit(2.0), F.shiftright("dealing", 6)) / 32), F.lit(1))
    members = (shared.groupBy("doc_id", "dealing")
               .agg(F.count("*").alias("n"), F.collect_set("region").alias("regions"))
               .where(F.col("n") >= least)
               .select("doc_id", F.explode("regions").alias("region")).distinct()
               .join(firsts.select(F.col("first").alias("doc_id"), "n_shingles"), "doc_id"))
    members = members.checkpoint()
    sizes = (members.groupBy("region").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
             .where("n > 1")
             .select("region", F.ceil(F.col("s") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (members.join(sizes, "region").withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("doc_id").alias("_id"), "region", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))

    def join_region(table: pa.Table) -> pa.Table:
        lows, highs, total = [], [], 0
        for batch in table.combine_chunks().to_batches():
            for rows, words_of in text_slices(batch, lower=True):
                text, hashes = _sets(words_of, words)
                lows.append(text + total)
                highs.append(hashes)
                total += len(rows)
        group = _linked(np.concatenate(lows), np.concatenate(highs), total)
        linked = np.flatnonzero(group != np.arange(total))
        ids = table.column("doc_id")
        return pa.table({"doc_id": ids.take(pa.array(linked)), "first": ids.take(pa.array(group[linked]))})

    found = (texts.join(placed, F.col("doc_id") == F.col("_id"))
             .select("region", "low", "high", "doc_id", "text")
             .groupBy("region", "low", "high").applyInArrow(join_region, f"doc_id {key}, first {key}"))
    groups = connected_components(copies.unionByName(found))
    return (measured.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
