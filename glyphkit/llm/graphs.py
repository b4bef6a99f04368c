"""Connected components of large graphs with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphkit.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` of every node in ``edges`` (long columns ``a``, ``b``); root is the smallest node
    that is reachable.  Self loops keep a node without neighbours in the result.

    Alternates two steps until the edges form stars around their roots: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step is a grouped minimum and a
    join, so a node with very many neighbours is combined before the shuffle and split in the join.  The
    edges are checkpointed after each pass; an empty table has no nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    loops = edges.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    links = _distinct(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    links = links.checkpoint()
    while not _are_stars(links):
        links = _small_star(_large_star(links)).checkpoint()
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root"))
    return nodes.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("root").alias("root"))


def _distinct(links: DataFrame) -> DataFrame:
    return links.groupBy("u", "v").agg(F.lit(1).alias("n")).select("u", "v")


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end has one link only, and its smaller end has none to a node below it."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("above")) \
        .unionByName(links.select(F.col("v").alias("node"), F.lit(0).alias("above")).distinct())
    counts = ends.groupBy("node").agg(F.count("above").alias("n"), F.sum("above").alias("above"))
    return counts.where("above > 0 and n > 1").count() == 0


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _distinct(moved.unionByName(least.withColumnRenamed("m", "v")))
