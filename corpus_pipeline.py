"""From raw documents to a cleaned, mixed and tokenized training corpus.

Five stages run one after the other; each reads what the one before it has written:
texts of poor quality go, one document of each near-duplicate group stays, passages that
occur in earlier documents are cut out, sources are mixed to their target weights, and
the texts are encoded.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import bpe, jaccard_join, quality_rules, queries, source_mixing, substring_dedup
from tradelens.session import checkpoint_dir
from tradelens.sources.tables import read_table


def _texts_only(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a change to doc_id and text; other columns ride along, whatever their names are."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    changed = change(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others")))
    return changed.select(*[F.col(c if c in ("doc_id", "text") else f"_others.`{c}`").alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without text fail them."""
    good = read_table(spark, sf_dir, "labels").where("quality = 1").select("doc_id")
    return _texts_only(docs, lambda texts: quality_rules.judge_documents(texts, good).where("kept"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-equal texts.

    Documents without a doc_id have no links and stay.
    """
    later = (jaccard_join.similar_groups(docs).where("component_id <> doc_id")
             .select(F.col("doc_id").alias("_later")).distinct())
    return docs.join(later, F.col("doc_id") == F.col("_later"), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with no word left go.

    ``n_chars``, if there is such a column, follows the text.
    """
    cut = _texts_only(docs, lambda texts: substring_dedup.remove_repeats(texts).where("n_words > n_removed"))
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return source_mixing.mix_documents(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE,
                                       queries.MAX_REPEAT)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    encoded = bpe.encode_texts(docs, queries.tokenizer_path())
    return bpe.decode_tokens(encoded.drop("text"), queries.tokenizer_path())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicate documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
