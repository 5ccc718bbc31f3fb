"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node with a link, as (node, component).

    A component is named by its smallest node.  Links are rewired towards
    smaller nodes in alternating steps until each node points at the
    smallest one of its component: first every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    steps grows with the logarithm of the component's size, links never grow
    in number, and a node with very many links only meets them in a minimum
    (combined before the shuffle) and in a join (which adaptive execution can
    split).  NULL nodes and links of a node to itself are left out.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    pairs = materialize(pairs.distinct())
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        either_way = pairs.unionByName(pairs.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = either_way.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = pairs.join(lowest.withColumnRenamed("node", "to"), "to").select("node", F.col("low").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
        pairs = materialize(smaller.unionByName(lowest.withColumnRenamed("low", "to")).distinct())
    roots = pairs.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return pairs.withColumnRenamed("to", "component").unionByName(roots)


def _fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal tables of distinct links: their number and two sums of hashes."""
    return tuple(
        pairs.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")),
            F.sum(F.xxhash64("to", "node").cast("decimal(38,0)")),
        ).first()
    )
