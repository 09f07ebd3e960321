"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.common import written


def _to_least(stars: DataFrame) -> DataFrame:
    """For each node with its neighbours (node, other): other and the least of node and neighbours."""
    least = stars.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return stars.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component: node, root. Nodes that are roots are left out.

    ``links`` has two columns of the same ordered type. Large stars and small
    stars take turns: each node's neighbours are linked to the least of them,
    until nothing changes. That takes about as many rounds as the logarithm
    of the longest chain. Every round is written, so a lost executor repeats
    one round.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_least(large.distinct())
        edges = written(
            small.select("node", F.col("least").alias("other"))
            .union(small.select(F.col("other").alias("node"), F.col("least").alias("other")))
            .where("node != other")
            .distinct(),
            "links",
        )
