"""Connected components of links between any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.session import stored

#: Links that are few enough to be joined up on the driver.
FEW_LINKS = 50_000


def _join_up(links: list[tuple]) -> list[tuple]:
    """The lowest node that each node is linked with, by union-find."""
    parent: dict = {}

    def top(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return [(node, top(node)) for node in parent]


def connected_components(links: DataFrame, few_links: int = FEW_LINKS) -> DataFrame:
    """Find which nodes are linked, directly or through others, however long the chain.

    ``links`` has the two columns ``a`` and ``b`` of one orderable type without nulls; direction, repeats and
    links of a node with itself don't matter. Returns ``node`` and ``component``, the lowest node of its
    component, for every node that has a link to another one.

    Each round points the higher neighbours of every node to its lowest one, and then every node's lower
    neighbours to the lowest of them. Chains shrink quickly in this way, and a node with very many links costs
    one aggregation and one join, which Spark can split.
    """
    spark = links.sparkSession
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(links, "links")
        n, mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if n <= few_links:
            node = links.schema["a"].dataType
            found = _join_up([tuple(r) for r in links.collect()])
            return spark.createDataFrame(found, StructType([StructField("node", node, False), StructField("component", node, False)]))
        if (n, mark) == before:
            break
        before = n, mark
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
