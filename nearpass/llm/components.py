"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.llm.common import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has columns (a, b); order, repeats and self-links do not matter and
    nulls link nothing. Returns (node, component) for every node with a link to
    another node, other than the component's smallest one.

    Alternates two steps until the links stop changing: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Each step is a minimum per node and a join, so no neighbourhood is ever
    gathered in one place, and the number of rounds grows with the logarithm of
    the longest chain.
    """
    scratch = Scratch(links.sparkSession, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links, seen = scratch.put(links.distinct()), None
    while (state := _signature(links)) != seen:
        seen = state
        links = scratch.put(_hand_down(_hand_up(links)))
        scratch.drop_before_last()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _hand_up(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = links.union(links.select("lo", "hi")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")).distinct()


def _hand_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.toDF("hi", "lo")).distinct()


def _signature(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
