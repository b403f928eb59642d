"""Exact search for the vectors with the highest inner products.

Vectors are dealt into blocks, and each block becomes an M-tree: pages of entries that
hold a centre, a covering radius and the distance to the centre of the page above. For a
query ``q`` and a vector ``x`` within ``r`` of a centre ``c``, the triangle inequality gives
``q.x <= q.c + |q| r``. The search opens the page with the highest bound first and stops when
no page can beat the results at hand; distances to the page above rule out pages before their own
products are computed. Each block of queries visits each tree, and Spark merges the best
of every tree, so the result is exact.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREE_VECTORS = 8192
PAGE_VECTORS = 128
FANOUT = 16
QUERY_BLOCK = 512
#: Allowance for rounding in bounds, relative to the lengths involved.
_SLACK = 1e-9
_LONG = (1 << 63) - 1
_NONE = -(1 << 63)


def _build(vectors: np.ndarray, rows: np.ndarray, above: np.ndarray | None) -> dict:
    """A page over the given rows, with pages below it where they are many."""
    points = vectors[rows]
    centre = points.mean(axis=0)
    away = np.linalg.norm(points - centre, axis=1)
    page = {"centre": centre, "radius": float(away.max()),
            "up": 0.0 if above is None else float(np.linalg.norm(centre - above))}
    if len(rows) <= PAGE_VECTORS:
        return page | {"rows": rows}
    # Evenly spaced rows by distance from the centre seed the pages below.
    seeds = points[np.argsort(away, kind="stable")[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]]
    near = (((seeds ** 2).sum(axis=1)) - 2 * points @ seeds.T).argmin(axis=1)
    if np.bincount(near, minlength=FANOUT).max() > 0.9 * len(rows):  # mostly equal vectors
        near = np.arange(len(rows)) * FANOUT // len(rows)
    return page | {"pages": [_build(vectors, rows[near == k], centre)
                             for k in range(FANOUT) if (near == k).any()]}


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integers held as doubles; beyond 64 bits they stay at the limit."""
    if float(np.abs(vectors).max()) * float(np.abs(queries).sum(axis=1).max()) < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    left, right = ([[int(x) for x in row] for row in side] for side in (queries, vectors))
    return np.array([[max(-_LONG, min(_LONG, sum(x * y for x, y in zip(a, b, strict=True))))
                      for b in right] for a in left], dtype=np.int64)


def search_tree(tree: dict, query_ids: np.ndarray, queries: np.ndarray, k: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best vectors of one tree for each query, best first.

    Rows with a query's own id are left out; places that stay free have the score _NONE. Queries
    share a page's visit, but each takes part only while the page can still improve its results.
    """
    scores = np.full((len(queries), k), _NONE)
    ids = np.full((len(queries), k), _LONG)
    lengths = np.linalg.norm(queries, axis=1)
    slack = _SLACK * lengths * (tree["longest"] + 1) + _SLACK
    everyone = np.arange(len(queries))
    top = tree["root"]
    products = queries @ top["centre"]
    queue, number = [(0.0, 0, everyone, products, products + lengths * top["radius"] + slack, top)], 0
    while queue:
        _, _, who, products, bound, page = heapq.heappop(queue)
        able = bound >= scores[who, -1]
        who, products = who[able], products[able]
        if not len(who):
            continue
        if "rows" in page:
            found = _products(queries[who], tree["vectors"][page["rows"]])
            names = np.broadcast_to(tree["ids"][page["rows"]], found.shape)
            own = names == query_ids[who, None]
            all_scores = np.concatenate([scores[who], np.where(own, _NONE, found)], axis=1)
            all_ids = np.concatenate([ids[who], np.where(own, _LONG, names)], axis=1)
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            scores[who] = np.take_along_axis(all_scores, best, axis=1)
            ids[who] = np.take_along_axis(all_ids, best, axis=1)
            continue
        for below in page["pages"]:
            # Known distances first: many products with a page's centre needn't be computed.
            near = products + lengths[who] * (below["up"] + below["radius"]) + slack[who] >= scores[who, -1]
            if near.any():
                some, number = who[near], number + 1
                inner = queries[some] @ below["centre"]
                most = inner + lengths[some] * below["radius"] + slack[some]
                heapq.heappush(queue, (-float(most.max()), number, some, inner, most, below))
    return scores, ids


def _packed(frame: DataFrame, size: int, tree: bool) -> DataFrame:
    """Blocks of up to ``size`` vectors of one length as single rows: (dims, block)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dims: int) -> pa.RecordBatch:
            parts = held.pop(dims)
            made = {"ids": np.concatenate([i for i, _ in parts]),
                    "vectors": np.concatenate([v for _, v in parts])}
            if tree:
                made["root"] = _build(made["vectors"], np.arange(len(made["ids"])), None)
                made["longest"] = float(np.linalg.norm(made["vectors"], axis=1).max())
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([pickle.dumps(made)], pa.binary())],
                names=["dims", "block"])

        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(values.offsets.to_numpy())
            starts = values.offsets.to_numpy()[:-1] - values.offsets[0].as_py()
            flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                vectors = flat[starts[rows][:, None] + np.arange(dims)]
                for lo in range(0, len(rows), size):
                    part = ids[rows[lo:lo + size]], vectors[lo:lo + size]
                    if sum(len(i) for i, _ in held.get(dims, [])) + len(part[0]) > size:
                        yield block(dims)
                    held.setdefault(dims, []).append(part)
        for dims in list(held):
            yield block(dims)

    return frame.mapInArrow(pack, "dims int, block binary")


def top_products(vectors: DataFrame, queries: DataFrame, k: int, scale: float = 256.0) -> DataFrame:
    """The ``k`` highest inner products of each query over all vectors but its own.

    Both tables have vec_id and embedding; each component ``x`` counts as ``floor(scale * x)``.
    Returns (query_id, rank, vec_id, score), ties to the smaller vec_id; fewer rows where there
    are fewer candidates. Rows whose id or vector is null, or whose vector is empty or holds a
    null or non-finite component, take no part, and vectors meet only those of their own
    length. Repeated rows are candidates of their own.
    """
    def whole(table: DataFrame) -> DataFrame:
        usable = F.forall("embedding", lambda x: F.coalesce(
            F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return (table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
                .select(F.col("vec_id").cast("long").alias("vec_id"),
                        F.transform("embedding", lambda x: F.rint(
                            F.floor(x.cast("double") * scale).cast("double"))).alias("v")))

    candidates = whole(vectors)
    n_trees = max(1, -(-candidates.count() // TREE_VECTORS))
    # Every tree gets a number below n_trees, however many partitions there are, and so meets each query once.
    trees = (_packed(candidates.repartition(n_trees, "vec_id"), TREE_VECTORS, True)
             .select("dims", F.col("block").alias("tree"), F.pmod(F.spark_partition_id(), F.lit(n_trees)).alias("part")))
    blocks = (_packed(whole(queries), QUERY_BLOCK, False)
              .select("dims", F.col("block").alias("queries"),
                      F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("part")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_tree, packed_queries in zip(batch.column(0), batch.column(1), strict=True):
                tree, asked = (pickle.loads(x.as_py()) for x in (packed_tree, packed_queries))
                scores, ids = search_tree(tree, asked["ids"], asked["vectors"], k)
                full = scores != _NONE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(asked["ids"], full.sum(axis=1)), pa.int64()),
                     pa.array(ids[full]), pa.array(scores[full])], names=["query_id", "vec_id", "score"])

    found = (trees.join(blocks, ["part", "dims"]).select("tree", "queries")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
