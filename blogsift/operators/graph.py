"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every node of ``edges`` (a, b); the component is its smallest node.

    Each round hangs every component under the smallest one it touches, halves the paths, and
    replaces the edges by those between the components that remain.  So long chains take few
    rounds.  An edge from a node to itself only names the node.
    """
    nodes = materialise(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component_id", F.col("id")), "components")
    edges = materialise(edges.where("a <> b").select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).distinct(), "edges")
    while not edges.isEmpty():
        up = edges.groupBy("hi").agg(F.min("lo").alias("lo"))
        for _ in range(2):
            above = up.select(F.col("hi").alias("lo"), F.col("lo").alias("top"))
            up = up.join(above, "lo", "left").select("hi", F.coalesce("top", "lo").alias("lo"))
        up = materialise(up, "parents")
        nodes = materialise(nodes.join(up, nodes.component_id == up.hi, "left").select("id", F.coalesce("lo", "component_id").alias("component_id")), "components")
        ends = edges
        for side in ("lo", "hi"):
            parent = up.select(F.col("hi").alias(side), F.col("lo").alias("top"))
            ends = ends.join(parent, side, "left").withColumn(side, F.coalesce("top", side)).drop("top")
        edges = materialise(ends.where("lo <> hi").select(F.least("lo", "hi").alias("lo"), F.greatest("lo", "hi").alias("hi")).distinct(), "edges")
    return nodes
