"""Keep documents that read like a trusted corpus.

Words and word pairs are hashed into buckets. Two multinomials over the buckets are
counted in Spark: one over the trusted documents, one over all documents. A document's
score is the mean log-likelihood ratio of its n-grams under the two; a document is kept
when the score reaches a fixed threshold. Simple counts that flag broken texts come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.word_hashes import TextSlice, record_batches, repeated_in_text, text_slices

BUCKETS = 1 << 16
#: Mean log ratio per n-gram from which a document is kept.
THRESHOLD = -0.1
#: N-grams added to the counts of each bucket.
DOUBT = 10.0

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Added columns with their types in Arrow and Spark.
_BASE = [("n_words", pa.int64(), T.LongType()), ("word_chars", pa.int64(), T.LongType()),
         ("n_symbols", pa.int64(), T.LongType()), ("n_dup_lines", pa.int64(), T.LongType()),
         ("n_repeat_words", pa.int64(), T.LongType()), ("base_failed", pa.bool_(), T.BooleanType()),
         ("score", pa.float64(), T.DoubleType())]


def _ngrams(texts: TextSlice, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and every pair of words."""
    pairs_at, pairs = texts.windows(2)
    of = texts.text_of_word
    return (np.concatenate([of, of[pairs_at]]),
            (np.concatenate([texts.words, pairs]) % np.uint64(buckets)).astype(np.int64))


def ngram_counts(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Rows of (bucket, trusted, total): how often n-grams of each bucket occur.

    ``trusted`` holds the doc_id of each trusted document. Each task adds up its own
    documents before anything is shuffled.
    """
    # Always a merge join: the list of trusted documents grows with the corpus.
    marks = (trusted.select(F.col("doc_id").alias("_trusted")).where("_trusted is not null")
             .distinct().hint("merge"))
    marked = (documents.select("doc_id", "text").join(marks, F.col("doc_id") == F.col("_trusted"), "left")
              .select("text", F.col("_trusted").isNotNull().alias("good")))
    schema = pa.schema([("bucket", pa.int32()), ("trusted", pa.int64()), ("total", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, good = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for rows, texts in text_slices(batch):
                of, bucket = _ngrams(texts, buckets)
                flags = rows.column("good").to_numpy(zero_copy_only=False).astype(bool)
                total += np.bincount(bucket, minlength=buckets)
                good += np.bincount(bucket[flags[of]], minlength=buckets)
        seen = np.flatnonzero(total)
        yield from record_batches(
            [{"bucket": seen, "trusted": good[seen], "total": total[seen]}], schema)

    return (marked.mapInArrow(count, "bucket int, trusted long, total long")
            .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("total").alias("total")))


def log_ratios(counts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log of trusted over overall probability of each bucket.

    Trusted texts' count of a bucket is held against what they would have if they read like all
    texts. ``DOUBT`` n-grams are added to both, so that rare words, which trusted texts may lack by
    chance, say little. The collected table has at most ``buckets`` rows. Without a trusted text
    every ratio is 0.
    """
    good, total = np.zeros(buckets), np.zeros(buckets)
    for row in counts.collect():
        good[row.bucket], total[row.bucket] = row.trusted, row.total
    expected = total / max(total.sum(), 1) * good.sum()
    return np.log((good + DOUBT) / (expected + DOUBT))


def score_documents(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """The documents' columns plus counts, ``base_failed`` and ``score``.

    A null or empty text has no words, fails the base rules and scores 0. Existing columns
    of the added names are replaced. The ratios are a fixed number of buckets in size.
    """
    added = [name for name, _, _ in _BASE]
    kept = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                columns = _measures(texts, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(columns[n], type=kind) for n, kind, _ in _BASE)],
                    names=[*rows.schema.names, *added])

    schema = T.StructType([*kept.schema, *(T.StructField(n, kind) for n, _, kind in _BASE)])
    return kept.mapInArrow(score, schema)


def _measures(texts: TextSlice, ratios: np.ndarray) -> dict[str, np.ndarray]:
    n, n_words = len(texts), np.diff(texts.offsets)
    # Every byte but the white space belongs to a word; code points begin at non-continuation bytes.
    begins = (texts.data & 0xC0) != 0x80
    white = (texts.data == 32) | ((texts.data >= 9) & (texts.data <= 13))
    line_text, lines = texts.lines()
    _, later = repeated_in_text(line_text, lines)
    of = texts.text_of_word
    at, triples = texts.windows(3)
    often, _ = repeated_in_text(of[at], triples)
    covered = np.zeros(len(of) + 2, dtype=bool)
    for shift in range(3):
        covered[at[often > 1] + shift] = True
    text, bucket = _ngrams(texts, len(ratios))
    repeats = np.bincount(of[covered[:len(of)]], minlength=n)
    return {
        "n_words": n_words,
        "word_chars": texts.sums(begins & ~white),
        "n_symbols": texts.sums(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_text[later], minlength=n),
        "n_repeat_words": repeats,
        "base_failed": (n_words < 50) | (100 * repeats > 50 * n_words),
        "score": np.bincount(text, ratios[bucket], n) / np.maximum(np.bincount(text, minlength=n), 1),
    }


def judge_documents(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                    buckets: int = BUCKETS) -> DataFrame:
    """The documents' columns plus the counts, ``base_failed``, ``score`` and ``kept``.

    ``trusted`` names trusted documents by doc_id; rows with a null doc_id are never trusted,
    but are counted and judged like all others. Repeated rows are judged alike, and an empty
    table gives an empty result.
    """
    ratios = log_ratios(ngram_counts(documents, trusted, buckets), buckets)
    return score_documents(documents.drop("kept"), ratios).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold))
