"""Connected components over an edge list, in a logarithmic number of DataFrame joins.

The two steps of Kiveris et al. (2014) alternate until no edge changes.  A large star links
every larger neighbour of a node to the smallest node it knows; a small star does so for the
smaller neighbours and the node itself.  Both keep the components as they are, and paths
shrink to stars whose centre is the smallest node, so long chains need few rounds.  Edges are
checkpointed each round: the plan stays small, and a lost executor repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmlake.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Component of every node that ``edges`` links to another one.

    Returns ``node`` and ``component``, the smallest node of its component.  Edges with a
    NULL end or from a node to itself link nothing.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))
    )
    edges, seen = edges.distinct().checkpoint(), None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        edges = _small_star(_large_star(edges)).checkpoint()
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(centre, "u")
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(centre, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(centre.select("u", F.col("m").alias("v"))).distinct()
