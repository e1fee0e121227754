"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that has a smaller one in its component.

    Alternates large-star and small-star steps, which turn each component into
    a star around its least node.  The edges never become more.  Least nodes
    are written before edges join them, so that Spark can split the edges of a
    node that has very many over several tasks.
    """
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = keep(both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least")), "least-nodes")
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = keep(large, "large-stars")
        least = keep(large.groupBy("node").agg(F.min("root").alias("least")), "least-nodes")
        small = large.join(least, "node").filter("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = keep(small.unionByName(least.withColumnRenamed("least", "root")).distinct(), "components")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return stars
        before = now
