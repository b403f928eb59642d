"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score for every record key, and the record
goes to the shard with the best score. A record's place depends only on its key
and the shards' names and weights, so adding a shard moves records only into the
new one, and removing a shard moves only the records it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that each shard is numbered in; one task numbers the records of a few parts.
PARTS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number (0-based) of a key among shards with the given weights.

    With ``u`` uniform in (0, 1) and drawn from the key and the shard number, the
    shard with the smallest ``-ln(u) / weight`` wins, which gives each shard a share
    of the keys in proportion to its weight. A shard of weight 0 gets nothing.
    Equal keys, nulls included, share a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shard weights must be zero or more, and one above zero")
    scores = []
    for shard, weight in enumerate(weights):
        if weight:
            draw = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
            u = (draw.cast("double") + 0.5) / float(1 << 53)
            scores.append(F.struct((-F.log(u) / float(weight)).alias("score"),
                                   F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float],
                  parts: int = PARTS) -> DataFrame:
    """Add ``shard`` and ``slot`` to every record.

    ``slot`` numbers the records of a shard from 0 without gaps. Records are dealt
    into ``parts`` parts by a hash of all their columns; each part is numbered by
    itself and starts where the parts before it end, so no task sees a whole shard.
    A null key is a key like any other; repeated records keep a slot each; an empty
    table gives an empty result. Existing ``shard`` or ``slot`` columns are replaced.
    """
    records = records.drop("shard", "slot").withColumn(
        "shard", rendezvous_shard(F.col(key), weights))
    content = [F.col(f"`{c}`") for c, kind in records.dtypes
               if not kind.startswith(("map", "variant"))]
    dealt = records.withColumn("_part", F.pmod(F.xxhash64(*content), F.lit(parts)).cast("int"))
    counts = dealt.groupBy("shard", "_part").count()
    before = (F.sum("count").over(_window("shard").orderBy("_part")) - F.col("count"))
    starts = counts.select("shard", "_part", before.alias("_start"))
    # One row for each shard and part, however many records there are.
    placed = dealt.join(F.broadcast(starts), ["shard", "_part"])
    within = F.row_number().over(_window("shard", "_part").orderBy(F.col(key)))
    return placed.withColumn("slot", F.col("_start") + within - 1).drop("_part", "_start")


def _window(*keys: str):
    from pyspark.sql import Window

    return Window.partitionBy(*keys)


def write_shards(records: DataFrame, key: str, weights: Sequence[float], path: str) -> None:
    """Write the records as Parquet, one folder ``shard=N`` for each shard."""
    (records.drop("shard").withColumn("shard", rendezvous_shard(F.col(key), weights))
     .write.partitionBy("shard").parquet(path))
