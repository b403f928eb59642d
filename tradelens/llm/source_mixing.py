"""Mix document sources to target weights by repeating and sampling documents.

Every source gets a target size in words. The ratio of target and present size is
the source's repetition rate: each of its documents is taken ``floor(rate)`` times,
and once more with a probability equal to the fraction, decided by a hash of the
document's key. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import checkpoint_dir, cut_lineage

#: Hash seeds tried for each source; the one that meets the target best is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but the six ASCII white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _draw(key: Column, seed: int | Column) -> Column:
    """Uniform number in [0, 1) from a key and a seed."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11).cast("double")
            / float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   max_repeat: float) -> DataFrame:
    """Target size of every source, from rows of (source, source_size).

    Sources in ascending order, null last, take the weights in turn and share
    ``total_share`` times the sum of all sizes. No target exceeds ``max_repeat`` times
    its source's size: what a source can't take goes to the others by weight. The
    sources that hit their limit are those with the least size for their weight, so one
    running sum in that order finds them all. The window spans one row a source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn(
        "weight", F.element_at(cycle, F.pmod(F.row_number().over(order) - 1,
                                             F.lit(len(weights))).cast("int") + 1))
    limit = F.col("source_size") * F.lit(float(max_repeat))
    by_room = Window.orderBy(F.col("room"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_share))
              - (F.sum("limit").over(by_room) - F.col("limit")))
             / (F.sum("weight").over(everything)
                - (F.sum("weight").over(by_room) - F.col("weight"))))
    # A source's level is the target per weight if all sources before it are at their limit.
    # The first with room for its own level sets everyone's; later ones can only be lower.
    found = (weighted.withColumn("limit", limit)
             .withColumn("room", F.col("limit") / F.col("weight"))
             .withColumn("level", level)
             .withColumn("final", F.max(F.when(F.col("room") >= F.col("level"), F.col("level")))
                         .over(everything)))
    target = F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit")))
    return found.select("source", "source_size", target.alias("target"))


def _sized(documents: DataFrame, key: str) -> DataFrame:
    """Key, source and size of each document; the texts are read once."""
    sized = documents.select(F.col(key), F.col("source"), word_count(F.col("text")).alias("size"))
    checkpoint_dir(documents.sparkSession)
    return sized.checkpoint()


def _source_rates(sized: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float,
                  key: str, seeds: int) -> DataFrame:
    """Rows of (_source, source_size, target, rate, seed), one for each source."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, total_share, max_repeat)
    rates = targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(F.lit(0.0)).alias("rate")).checkpoint()
    whole, part = F.floor("rate"), F.col("rate") - F.floor("rate")

    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    extra = [F.sum(F.when(_draw(F.col(key), s) < part, F.col("size")).otherwise(F.lit(0)))
             for s in range(seeds)]
    misses = F.array(*[
        F.struct(F.abs(e + F.first(whole * F.col("source_size"))
                       - F.first("target")).alias("miss"), F.lit(s).alias("seed"))
        for s, e in enumerate(extra)])
    chosen = (rated.groupBy("_source").agg(F.array_min(misses)["seed"].alias("seed"))
              .withColumnRenamed("_source", "_of"))
    # Kept, as the size of a table on disk is known: a small one goes to every task.
    return cut_lineage(rates.join(chosen, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of"))


def _copies(key: Column, rate: Column, seed: Column) -> Column:
    """How often a document is taken at its source's rate and seed."""
    return (F.floor(rate) + F.when(_draw(key, seed) < rate - F.floor(rate), F.lit(1)).otherwise(F.lit(0))).cast("int")


def mix_counts(documents: DataFrame, weights: Sequence[float], total_share: float,
               max_repeat: float, key: str = "doc_id", seeds: int = SEEDS) -> DataFrame:
    """How often the mix takes each document.

    Returns (key, size, source, source_size, target, copies), a row for each document.
    The hash seed of a source is the one of ``seeds`` whose draws bring its taken words
    nearest to the target, so reruns agree and small sources come near it too.

    A null text has no words; a null source is a source like any other; a null key
    draws like any other key; repeated rows are each counted and taken alike; an
    empty table gives an empty result.
    """
    sized = _sized(documents, key)
    rates = _source_rates(sized, weights, total_share, max_repeat, key, seeds)
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .select(key, "size", "source", "source_size", "target",
                    _copies(F.col(key), F.col("rate"), F.col("seed")).alias("copies")))


def mix_documents(documents: DataFrame, weights: Sequence[float], total_share: float,
                  max_repeat: float, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, same columns.

    Cases are handled as in ``mix_counts``; a row whose key repeats is taken as often as
    its own source's rate and its key's draw say. Texts stay where they are: a document's
    key and its source's row say how often it is taken.
    """
    rates = _source_rates(_sized(documents, key), weights, total_share, max_repeat, key, SEEDS).select(
        "_source", F.struct("rate", "seed").alias("_mix"))
    copies = _copies(F.col(key), F.col("_mix.rate"), F.col("_mix.seed"))
    return (documents.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
