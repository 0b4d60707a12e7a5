"""Weights of the nodes in a network of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.sources.storage import cut_lineage


def page_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """PageRank of every node: ``node, rank``; the ranks sum to 1.

    ``links`` has one row for each linked pair: ``source``, ``target`` and a
    positive ``weight``.  The rank of nodes without outgoing links is shared among all.

    A step is one join and one aggregation over the links.  Steps go on until no
    rank can be off by more than the share ``tolerance`` of itself: what is still
    to come is at most ``damping / (1 - damping)`` times the last change, and no
    rank is below ``(1 - damping) / n``.
    """
    links = cut_lineage(links)
    sent = links.groupBy("source").agg(F.sum("weight").alias("_sent"))
    shares = cut_lineage(links.join(sent, "source").select("source", "target", (F.col("weight") / F.col("_sent")).alias("_share")))
    nodes = cut_lineage(links.select(F.explode(F.array("source", "target")).alias("node")).distinct())
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1 / max(n, 1)))
    change = 1.0 if n else 0.0
    while change > tolerance * (1 - damping) ** 2 / damping / max(n, 1):
        received = (
            shares.join(ranks, F.col("source") == F.col("node"))
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("_share")).alias("_received"))
        )
        step = cut_lineage(ranks.join(received, "node", "left").select("node", F.col("rank").alias("_before"), F.coalesce("_received", F.lit(0.0)).alias("_received")))
        base = (1 - damping * step.agg(F.sum("_received")).first()[0]) / n
        moved = step.withColumn("rank", damping * F.col("_received") + base)
        change = moved.agg(F.sum(F.abs(F.col("rank") - F.col("_before")))).first()[0]
        ranks = moved.select("node", "rank")
    return ranks
