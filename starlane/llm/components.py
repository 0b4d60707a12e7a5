"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import stored


def _linked_to_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node next to it.

    ``pairs`` holds ``(u, v)`` for each neighbour ``v`` of ``u``.  The minimum is
    combined before the shuffle; the join back is one that Spark can split
    when a single node has very many neighbours.
    """
    smallest = pairs.groupBy("u").agg(F.min(F.least("u", "v")).alias("low"))
    around = pairs.join(smallest, "u")
    moved = around.where(F.col("v") > F.col("u")) if larger_only else around.where(F.col("v") != F.col("low"))
    links = moved.select(F.col("v").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        links = links.unionByName(smallest.select(F.col("u").alias("a"), F.col("low").alias("b")))
    return links.where("a <> b").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; a component is named
    by its smallest node.

    Each round links the larger neighbours of every node, then the smaller
    ones, to the smallest node around it, until every component is a star.
    The number of rounds grows with the logarithm of the longest path.  Edges
    with a null end and loops join nothing; a node that has only such edges
    is not returned.  The links of every round are written to shared storage.
    """
    links = stored(
        edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .distinct(),
        "links",
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        hung = _linked_to_smallest(both, larger_only=True)
        links = stored(_linked_to_smallest(hung.toDF("u", "v"), larger_only=False), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
