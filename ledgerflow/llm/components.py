"""Connected components of links between ids, by joins that keep every table distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def _settled(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b`` only, and no ``b`` hangs on another id."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")) \
        .unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    return ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below > 1 - above and below > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and the smallest id that it reaches as ``component``, for ids that aren't the smallest themselves.

    ``links`` has two id columns ``a`` and ``b`` in any order. Each turn hooks all
    neighbours of an id to the smallest of them, first those above it, then those
    below, until every id hangs on its component's smallest.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written first, so the join can split the rows of an id with very many neighbours.
        least = checkpointed(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(down.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
