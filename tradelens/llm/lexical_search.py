"""Find the documents that share the most telling terms with each of a set of items.

Documents are reduced to the terms that occur in any item, in order of frequency, rarest first.
Some thousands of such vectors at a time make a trie (an FP-tree), so documents that begin with
the same rare terms lie below one node. Of each branch a node knows how often its documents hold
a term at most, and how short the shortest is: together an upper bound of their scores. An item
is looked up depth first, best branch first, leaving out branches that can't beat what it has.
"""

from __future__ import annotations

import heapq
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_dir

#: Characters of items that are looked up in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: Documents of one tree.
TREE_DOCUMENTS = 8192

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                 for b in range(256))


def terms_of(text: str | bytes | None) -> list[bytes]:
    """Terms of a text in order: runs of digits, letters and characters beyond ASCII.

    Only the letters A to Z are put in lower case.
    """
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(_LETTERS).split()


class DocumentTree:
    """A trie over term vectors, kept as the sorted vectors themselves.

    A node is a range of documents in this order; its branches are made when it is first visited.
    ``bounds`` says where each document's terms begin in ``terms``, which are in ascending order
    within a document, and ``counts`` how often it holds each.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, bounds: np.ndarray, terms: np.ndarray,
                 counts: np.ndarray):
        data = terms.astype(">u4").tobytes()
        paths = [data[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.paths = [paths[i] for i in order]
        self.ids, self.m = ids[order], m[order]
        sizes = np.diff(bounds)[order]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(self.bounds[-1]) + np.repeat(bounds[:-1][order] - self.bounds[:-1], sizes)
        self.terms, self.counts = terms[at], counts[at]
        self.nodes: dict[tuple[int, int], tuple] = {}

    def _branches(self, lo: int, hi: int) -> list[int]:
        """Where each branch of a node begins.

        A branch with more than half of the documents is opened at once, so no document lies
        deeper than the logarithm of their number.
        """
        most, starts, wide = (hi - lo) // 2, [], [(lo, hi)]
        while wide:
            a, b = wide.pop()
            depth = len(os.path.commonprefix([self.paths[a], self.paths[b - 1]])) // 4 * 4
            at = a
            while at < b:
                step = self.paths[at][depth:depth + 4]
                end = at + 1
                # Documents that end here are branches of their own.
                while step and end < b and self.paths[end][depth:depth + 4] == step:
                    end += 1
                if end - at > max(most, 1):
                    wide.append((at, end))
                else:
                    starts.append(at)
                at = end
        return sorted(starts)

    def node(self, lo: int, hi: int) -> tuple:
        """Branches of a node: starts, ends, least ids; and by term what it adds to a branch at most."""
        if (lo, hi) not in self.nodes:
            starts = np.array(self._branches(lo, hi))
            a, b = self.bounds[lo], self.bounds[hi]
            branch = np.repeat(np.arange(len(starts)), np.diff(self.bounds[np.append(starts, hi)]))
            keys = (self.terms[a:b].astype(np.int64) << 32) | branch
            order = np.argsort(keys, kind="stable")
            keys, counts = keys[order], self.counts[a:b][order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            tf = np.maximum.reduceat(counts, first).astype(np.int64)
            branch = keys[first] & 0xFFFFFFFF
            m = np.minimum.reduceat(self.m[lo:hi], starts - lo)[branch]
            self.nodes[lo, hi] = (starts, np.append(starts, hi)[1:],
                                  np.minimum.reduceat(self.ids[lo:hi], starts - lo),
                                  keys[first] >> 32, branch, 1_000_000_000 * tf // (1000 * tf + 8 * m))
        return self.nodes[lo, hi]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Put the tree's documents into ``best``, a heap of the k highest (score, -id)."""
        waiting, edges = [(0, 0, 0, len(self.ids))], np.concatenate([terms, terms + 1])
        while waiting:
            bound, least_id, lo, hi = waiting.pop()
            if bound and len(best) == k and (bound, -least_id) < best[0]:
                continue
            starts, ends, ids, node_terms, branch, gains = self.node(lo, hi)
            first, last = node_terms.searchsorted(edges).reshape(2, -1)
            sizes = last - first
            before = sizes.cumsum() - sizes
            at = np.arange(sizes.sum()) + (first - before).repeat(sizes)
            scores = np.zeros(len(starts), np.int64)
            np.add.at(scores, branch[at], weights.repeat(sizes) * gains[at])
            able = (scores >= (best[0][0] if len(best) == k else 1)).nonzero()[0]
            able = able[np.lexsort((ids[able], -scores[able]))]
            deeper = []
            for i in able.tolist():
                entry = int(scores[i]), -int(ids[i])
                if len(best) == k and entry < best[0]:
                    break
                if ends[i] - starts[i] > 1:
                    deeper.append((entry[0], -entry[1], int(starts[i]), int(ends[i])))
                elif len(best) < k:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)
            waiting += reversed(deeper)


def _restrict(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Number of terms of each document, and which of the given ones it holds how often."""
    known = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, terms, counts, bounds = [], [], [], [0]
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.extend(held.keys())
                counts.extend(held.values())
                bounds.append(len(terms))
            offsets = pa.array(bounds, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                names=["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def _rank_block(documents: DataFrame, items: dict, k: int, item_type: str) -> DataFrame:
    """The best documents of each of some items, given as lists of distinct terms."""
    spark = documents.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    path = os.path.join(checkpoint_dir(spark), f"lexical-search-{uuid.uuid4().hex}")
    _restrict(documents, numbers).write.parquet(path)
    vectors = spark.read.parquet(path)

    n_documents, n_terms = vectors.where("n > 0").agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1)))
                        for df in holding], np.int64)
    place = np.empty(len(numbers), np.int64)
    order = np.lexsort((np.arange(len(numbers)), holding))
    place[order] = np.arange(len(numbers))
    looked_up = []
    for item, terms in items.items():
        at = np.sort(place[[numbers[t] for t in terms]])
        looked_up.append((item, at, weights[order[at]]))
    shared = spark.sparkContext.broadcast((place, looked_up))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, looked_up = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in looked_up]
        for whole in batches:
            for lo in range(0, len(whole), TREE_DOCUMENTS):
                batch = whole.slice(lo, TREE_DOCUMENTS)
                sizes = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                terms = place[batch.column("terms").flatten().to_numpy()]
                row = np.repeat(np.arange(len(batch)), sizes)
                rarest_first = np.lexsort((terms, row))
                n = batch.column("n").to_numpy()
                tree = DocumentTree(
                    batch.column("doc_id").to_numpy(), 100 - 90 + 90 * n * n_documents // n_terms,
                    np.concatenate([[0], np.cumsum(sizes)]), terms[rarest_first],
                    batch.column("counts").flatten().to_numpy()[rarest_first])
                for (_, wanted, weight), found in zip(looked_up, best, strict=True):
                    tree.search(wanted, weight, k, found)
        rows = [(i, -least, score) for i, found in enumerate(best) for score, least in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], names=["_item", "doc_id", "score"])

    found = (vectors.where("n > 0 and doc_id is not null and size(terms) > 0")
             .mapInArrow(search, "_item long, doc_id long, score long"))
    names = spark.createDataFrame(list(enumerate(items)), f"_item long, item_id {item_type}")
    first = Window.partitionBy("_item").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .join(names, "_item").select("item_id", "rank", "doc_id", "score"))


def top_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k documents of highest score for each item: item_id, rank, doc_id, score.

    ``documents`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A
    term weighs more the fewer documents hold it; its part of the score grows with its share of
    the document, ever more slowly. Equal scores go by ascending doc_id; documents that share no
    term with an item are left out, so an item may have fewer than k rows or none.

    A null text has no terms. Documents without a doc_id count in the weights but aren't returned;
    repeated ones are returned as often as they occur. Rows with the same item_id are one item.
    Items are looked up in blocks of bounded size, each with a pass over all documents.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    results, block, size = [], {}, 0
    merged = items.where("text is not null").groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")).orderBy("item_id")
    for item, text in merged.toLocalIterator():
        terms = sorted(set(terms_of(text)))
        if not terms:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            results.append(_rank_block(documents, block, k, item_type))
            block, size = {}, 0
        block[item] = terms
        size += len(text)
    if block or not results:
        results.append(_rank_block(documents, block, k, item_type))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole
