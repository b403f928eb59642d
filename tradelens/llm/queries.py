"""The corpus operators as queries over a folder of tables.

Each function takes a session and a folder, applies one operator to the whole of its
table and returns one row for each record, with hashes in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (
    bpe,
    byte_bpe,
    chat_format,
    conversation_repair,
    html_extraction,
    jaccard_join,
    lexical_search,
    quality_rules,
    sharding,
    source_mixing,
    substring_dedup,
    topk_search,
    toxicity,
)
from tradelens.sources.tables import read_table

#: Weights that the sources take in turn, and the mix's size against all documents.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_REPEAT = 2.0
N_SHARDS = 24
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: One vector in so many is a query.
QUERY_STEP = 50


def tokenizer_path() -> str:
    """The word-ending BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and hash of each document's tokens, and the hash of the text they decode to."""
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(texts, tokenizer_path()).drop("text")
    decoded = bpe.decode_tokens(encoded, tokenizer_path())
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """As ``document_tokens``, with the byte-level vocabulary for many languages."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(texts, ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold."""
    texts = read_table(spark, root, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(texts).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that links of near-equal texts connect."""
    return jaccard_join.similar_groups(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return topk_search.top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), 5)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of highest score for each benchmark item."""
    found = lexical_search.top_documents(read_table(spark, root, "documents"),
                                         read_table(spark, root, "benchmark"), 10)
    return found.select("item_id", "rank", "doc_id", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from two thirds of the labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = toxicity.score_texts(documents, toxicity.learn_toxicity(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of each document, with those of good label as the trusted ones."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    judged = quality_rules.judge_documents(
        read_table(spark, root, "documents").select("doc_id", "text"), good)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, and its source's size and target."""
    counts = source_mixing.mix_counts(read_table(spark, root, "documents"), SOURCE_WEIGHTS,
                                      MIX_SHARE, MAX_REPEAT)
    return counts.select("doc_id", "size", "source_size", "target",
                         (F.col("size") * F.col("copies")).alias("taken"))


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its formatted text."""
    made = chat_format.format_conversations(turns)
    read = made.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                       chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text,
                                                                 F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in ``conversations``; no turns need no repair."""
    lines = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    repairs = conversation_repair.repair_conversations(turns).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).withColumnRenamed("conv_id", "_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    joined = conversations.join(repairs, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return joined.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_records(records, "doc_id", [1.0] * N_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"),
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (N_SHARDS + 1)).alias("grown_shard"))
