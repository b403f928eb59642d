"""Remove passages that already stand in an earlier document.

A window is a fixed number of consecutive words. A word goes if a window that covers it also
starts in a document with a smaller doc_id. Every window gets a Rabin-Karp hash; Spark counts
the hashes, and repeated windows merge into maximal intervals of removed words.

Most windows occur once, so their hashes needn't be moved. Each window has an anchor: the
smallest hash among the short phrases inside it. Equal windows have equal anchors, and a run
of adjacent windows mostly shares one, so the first step moves one row for each run. A run
that stands in an earlier document as a whole is settled there. Only where runs differ but
share an anchor, at the edges of common passages, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.word_hashes import TextSlice, text_slices

WINDOW_WORDS = 50
PHRASE_WORDS = 10
_RUN_FIELDS = [("anchor", pa.int64()), ("run", pa.int64()), ("first", pa.int32()), ("windows", pa.int32())]


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` adjacent values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def _runs(texts: TextSlice, window: int) -> dict[str, np.ndarray]:
    """Runs of adjacent windows with the same anchor: text, anchor, hash, first window, number.

    ``first`` counts words from the start of the slice. The hash covers all words of the run.
    """
    phrase = min(PHRASE_WORDS, window)
    at, _ = texts.windows(window)
    if not len(at):
        return {k: np.empty(0, np.int64) for k in ("text", "anchor", "run", "first", "windows")}
    n = len(texts.words) - phrase + 1
    anchors = _least(texts.spans(np.arange(n), np.arange(phrase, phrase + n)), window - phrase + 1)[at]
    text = texts.text_of_word[at]
    begins = np.flatnonzero(np.concatenate(
        [[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])]))
    counts = np.diff(np.append(begins, len(at)))
    first = at[begins]
    return {"text": text[begins], "anchor": anchors[begins].view(np.int64), "first": first,
            "run": texts.spans(first, first + counts + window - 1).view(np.int64), "windows": counts}


def _map_texts(table: DataFrame, schema: str | T.StructType, make, having: str | None = None) -> DataFrame:
    """Rows that ``make`` gets from a run of rows and their hashed texts.

    ``having`` names a column that must not be null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if having:
                batch = batch.filter(batch.column(having).is_valid())
            for rows, texts in text_slices(batch):
                yield make(rows, texts)

    return table.mapInArrow(run, schema)


def _in_earlier_texts(places: DataFrame, kinds: DataFrame, hashed: str) -> DataFrame:
    """Places whose anchor and hash an earlier document has too.

    ``kinds`` has the earliest document of each anchor and hash, and how many ``places`` they have.
    What occurs once needs no join. The join's key is equal when anchor and hash are, but neither
    side is dealt out by it yet, so Spark can split the places of a very common passage.
    """
    mark = F.col(hashed).bitwiseXOR(F.col("anchor"))
    repeated = kinds.where("places > 1").select("anchor", mark.alias("mark"), "earliest")
    return (places.withColumn("mark", mark).drop(hashed).join(repeated, ["anchor", "mark"])
            .where(F.col("earliest") < F.col("doc_id")))


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows of (doc_id, spans): where windows start that also start in an earlier document.

    ``spans`` lists (first, windows): ``windows`` adjacent windows, the first of them at word
    ``first`` of the document. Documents without any have no row.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")

    def find_runs(rows: pa.RecordBatch, words: TextSlice) -> pa.RecordBatch:
        found = _runs(words, window)
        found["first"] = found["first"] - words.offsets[found["text"]]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(found["text"])),
             *(pa.array(found[name], type=kind) for name, kind in _RUN_FIELDS)],
            names=["doc_id", *(name for name, _ in _RUN_FIELDS)])

    key = dict(texts.dtypes)["doc_id"]
    runs = _map_texts(texts, f"doc_id {key}, anchor long, run long, first int, windows int", find_runs)
    earliest = [F.min("doc_id").alias("earliest"), F.count("*").alias("places")]
    kinds = runs.groupBy("anchor", "run").agg(*earliest)
    # Anchors with different runs; each row stands for one kind of run, however often it occurs.
    mixed = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
             .select("anchor"))
    whole = _in_earlier_texts(runs, kinds, "run").select("doc_id", "first", "windows")
    open_runs = (kinds.join(mixed, "anchor").groupBy("earliest")
                 .agg(F.collect_set("anchor").alias("anchors")).withColumnRenamed("earliest", "_of"))

    def find_windows(rows: pa.RecordBatch, words: TextSlice) -> pa.RecordBatch:
        found = _runs(words, window)
        asked = rows.column("anchors")
        of = np.repeat(np.arange(len(rows)), np.diff(asked.offsets.to_numpy()))
        wanted = np.stack([of, asked.flatten().to_numpy()], axis=1)
        mine = np.stack([found["text"], found["anchor"]], axis=1)
        pair = np.dtype([("text", np.int64), ("anchor", np.int64)])
        keep = np.isin(np.ascontiguousarray(mine, np.int64).view(pair).ravel(),
                       np.ascontiguousarray(wanted, np.int64).view(pair).ravel())
        counts = found["windows"][keep]
        text = np.repeat(found["text"][keep], counts)
        first = (np.repeat(found["first"][keep] - (np.cumsum(counts) - counts), counts)
                 + np.arange(counts.sum()))
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(text)),
             pa.array(np.repeat(found["anchor"][keep], counts), pa.int64()),
             pa.array(words.spans(first, first + window).view(np.int64), pa.int64()),
             pa.array(first - words.offsets[text], pa.int32())],
            names=["doc_id", "anchor", "window", "first"])

    # An outer join of whole rows: whoever joins the documents by doc_id next reuses its shuffle.
    edges = _map_texts(documents.join(open_runs, F.col("doc_id") == F.col("_of"), "left"),
                       f"doc_id {key}, anchor long, window long, first int", find_windows, having="anchors")
    single = _in_earlier_texts(edges, edges.groupBy("anchor", "window").agg(*earliest), "window").select(
        "doc_id", "first", F.lit(1).alias("windows"))
    return (whole.unionByName(single).groupBy("doc_id")
            .agg(F.collect_set(F.struct("first", "windows")).alias("spans")))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents' columns with repeated passages cut out of ``text``, plus two counts.

    ``n_words`` and ``n_removed`` count each text's words and those removed; kept words are
    joined by one space. Windows are judged on the texts as they come in.

    A null text counts as an empty one. A document with a null doc_id neither loses words nor
    makes others lose any. Rows that share a doc_id count as one document's texts: what one of
    them loses at some place, all lose there, so give texts their own ids first. Existing
    columns of the added names are replaced.
    """
    kept = documents.drop("n_words", "n_removed", "_spans")
    spans = repeated_windows(kept, window).select(
        F.col("doc_id").alias("_of"), F.col("spans").alias("_spans"))
    joined = kept.join(spans, F.col("doc_id") == F.col("_of"), "left").drop("_of")
    names = kept.columns

    def cut(rows: pa.RecordBatch, words: TextSlice) -> pa.RecordBatch:
        total = len(words.words)
        spans = rows.column("_spans")
        lists = spans.flatten()
        lengths = np.diff(spans.offsets.to_numpy()) * spans.is_valid().to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(rows)), lengths)
        first = lists.field("first").to_numpy() + words.offsets[text]
        end = np.minimum(first + lists.field("windows").to_numpy() + window - 1, words.offsets[text + 1])
        change = np.zeros(total + 1, np.int64)
        np.add.at(change, np.minimum(first, total), 1)
        np.add.at(change, end, -1)
        gone = np.cumsum(change[:total]) > 0
        n_words = np.diff(words.offsets)
        n_removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
        return pa.RecordBatch.from_arrays(
            [*(words.joined(~gone) if n == "text" else rows.column(n) for n in names),
             pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=[*names, "n_words", "n_removed"])

    schema = T.StructType([*kept.schema, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return _map_texts(joined, schema, cut)
