"""Connected components of a graph given as a table of edges, by alternating star contractions.

Each round points every node at the smallest neighbour it knows (large star), then joins the
smaller neighbours of each node to the smallest of them (small star). The graph turns into stars in
a logarithmic number of rounds. A node with very many edges is reduced by a map-side minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.llm.storage import stored


def _round(edges: DataFrame) -> DataFrame:
    """``edges`` holds a > b. One large star and one small star."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    large = (
        both.where("b > a")
        .join(least, "a", "left")
        .select(F.col("b").alias("a"), F.coalesce("m", "a").alias("b"))
        .where("a > b")
        .distinct()
    )
    small = large.groupBy("a").agg(F.min("b").alias("m"))
    return (
        large.join(small, "a")
        .select(F.when(F.col("b") > F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))
        .where("a > b")
        .distinct()
    )


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """``node``, ``component``: each node that has an edge, with the smallest node it can reach.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats, loops and nulls don't
    matter. Nodes without an edge to another node are left out.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    mark = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("bigint")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark or not seen[0]:
            break
        mark, now = seen, stored(_round(now), name)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
