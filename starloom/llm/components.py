"""Connected components of a link table, by alternating star contractions.

Each pass joins and groups narrow link rows only. A node with a very large number
of links is aggregated before the shuffle, and its join partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Links with a null end are ignored, repeated links and self-links are harmless,
    and an empty table gives an empty result.
    """
    star = links.select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    star, before = stored(star), None
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = star.union(star.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        # Every larger neighbour of a node moves to the smallest node around it.
        large = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")
        ).distinct()
        # Every node's smaller neighbours then move to the smallest of them.
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        moved = large.join(root, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        star = stored(moved.union(root).distinct())
    nodes = star.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(star.select("low", "low").distinct())
