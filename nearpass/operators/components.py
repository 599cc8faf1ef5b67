"""Connected components of a graph of vessels, places or any other numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearpass.session import materialize


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `edges` (a, b): the smallest node it can reach, itself included.

    Edges are rewired until nothing changes: first each node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Both steps
    join on nodes only, never on a component, and the rounds grow with the
    logarithm of the longest chain.
    """
    edges = materialize(edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).dropna())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = materialize(links), None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "other")
        root = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        raised = both.where("other > node").join(root, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        raised = materialize(raised.distinct())
        root = raised.groupBy("high").agg(F.min("low").alias("root"))
        lowered = raised.join(root, "high").where("low > root").select("low", "root")
        links = materialize(lowered.union(root).toDF("high", "low").distinct())
    found = links.select(F.col("high").alias("node"), F.col("low").alias("label"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
