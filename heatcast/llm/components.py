"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcast.llm.stored import stored


def roots(parents: DataFrame) -> DataFrame:
    """Last ancestor of each node as (node, component), from parents in the same form, each smaller than its node.

    Every round a node takes its ancestor's ancestor, so long chains halve.
    """
    while True:
        above = parents.toDF("component", "above")
        if parents.join(above, "component", "left_semi").isEmpty():
            return parents
        parents = stored(parents.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component")))


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches, as (node, component), from links (a, b) of long nodes.

    Every round each node joins its smallest neighbour, and the trees that arise become the nodes of the next round.
    Two rounds at least halve the nodes that still have links.  Only the question whether links are left comes to
    the driver.
    """
    def between(a: str, b: str) -> list:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    edges = stored(links.select(*between("a", "b")).where("a != b").distinct())
    labels = edges.toDF("node", "component").where("false")
    while not edges.isEmpty():
        tops = roots(stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))))
        above = tops.toDF("component", "above")
        labels = stored(labels.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component"))
                        .union(tops))
        edges = stored(edges.join(tops.toDF("a", "top"), "a").join(tops.toDF("b", "other"), "b", "left")
                       .select(*between("top", F.coalesce("other", "b"))).where("a != b").distinct())
    return labels.union(labels.select("component", "component").distinct())
