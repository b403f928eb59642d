"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of (node, component): the smallest node that each linked node can reach.

    ``links`` has two columns with the linked nodes; rows with a null are ignored. Each turn
    hangs every node's neighbours on the smallest one near it, first the larger neighbours and
    then the smaller ones, which leaves one star for each component after a number of turns
    that grows with the logarithm of its size. Both steps combine a node's links before they
    are shuffled, so a node may have any number of them.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    known = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            break
        known = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _hang(both, larger=True)
        edges = _hang(edges, larger=False).checkpoint()
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or all its) neighbours with the smallest node around it."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    around = edges.join(least, F.col("u") == F.col("_u"))
    if larger:
        found = around.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        found = around.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return found.where("u <> v").distinct()
