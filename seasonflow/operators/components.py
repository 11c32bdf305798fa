"""Connected components of a graph given as a table of links.

Links are rewired until every node points straight at the smallest node that it
can reach. One step lets a node hand its larger neighbours to its smallest one,
the other hands over the smaller ones. Together they halve long chains, so the
number of rounds grows with the logarithm of a component's diameter, and the
table never holds more links than it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonflow.sources.scratch import materialise


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    ends = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = ends.groupBy("high").agg(F.min("low").alias("least"))
    joined = ends.join(smallest, "high").filter("low > high")
    return joined.select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smallest.withColumnRenamed("least", "low").unionByName(others).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Links with a null end are ignored. A node linked only to itself is its own
    component.
    """
    links = links.select("a", "b").dropna()
    alone = links.filter("a = b").select(F.col("a").alias("node"))
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = materialise(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialise(_smaller_to_smallest(_larger_to_smallest(edges)), "links")
    roots = edges.select(F.col("low").alias("node")).unionByName(alone).distinct()
    lone = roots.join(edges.select(F.col("high").alias("node")), "node", "left_anti")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        lone.select("node", F.col("node").alias("component"))
    )
