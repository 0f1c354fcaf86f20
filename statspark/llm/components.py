"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statspark.llm.common import write_table


def connected(links: DataFrame, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``); a component is named by a node in it.

    Every node takes its smallest neighbour as parent, and each link is
    replaced by one between the parents of its ends; links within one parent
    vanish.  This joins no components and separates none, and the graph
    shrinks until no link is left.  Nodes are ordered by their hash, so that
    long chains also shrink in few steps.  Each step is written, so a lost
    executor repeats one step at most.
    """
    ends = [F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("node")).alias(c) for c in ("a", "b")]
    edges = write_table(links.where("a <> b").select(*ends).distinct(), name)
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = write_table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")), name)
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.withColumnsRenamed({"node": "component"})
            labels = write_table(labels.join(moved, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")), name)
        ends = edges.join(parents.toDF("a", "pa"), "a").join(parents.toDF("b", "pb"), "b")
        edges = write_table(ends.where("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), name)
    if labels is None:
        labels = edges.toDF("node", "component")
    return labels.select("node.node", F.col("component.node").alias("component"))
