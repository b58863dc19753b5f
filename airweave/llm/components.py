"""Connected components of a graph in tables, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``: the smallest node of its component.

    Every round points neighbours at the smallest node near them, first those
    larger than a node, then those smaller. The rounds end when each node points
    at its root, after a number that grows with the logarithm of the graph's size.
    """
    edges = written(edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").selectExpr("b AS a", "low AS b").where("a != b").distinct()
        large = written(large, "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        down = large.join(low, "a").where("b != low").selectExpr("b AS a", "low AS b")
        small = written(down.unionByName(low.selectExpr("a", "low AS b")).distinct(), "edges")
        if small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty():
            break
        edges = small
    roots = edges.selectExpr("a AS node", "b AS root")
    return roots.unionByName(roots.selectExpr("root AS node", "root").distinct())
