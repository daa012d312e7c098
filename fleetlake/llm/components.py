"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.batches import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node, as (node, component).

    ``edges`` has the columns ``a`` and ``b``, of one orderable type, without
    NULLs. Each round links every node's larger neighbours to its smallest
    neighbour, then its smaller ones, which halves long chains; the rounds end
    when the links no longer change. Each round's links are written to the
    checkpoint folder, so a lost executor costs one round at most.

    Neighbourhoods are only ever reduced to their minimum and joined back, so
    a node with very many links is not gathered anywhere. Nodes without links
    to another node are not returned; no edges give no rows.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = checkpointed(links)
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = checkpointed(_small_star(_star(both, larger=True)))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now


def _star(neighbours: DataFrame, *, larger: bool) -> DataFrame:
    """Link neighbours to the smallest of their node's neighbourhood (the node itself included)."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = neighbours.join(smallest, "a")
    chosen = linked.where(F.col("b") > F.col("a")) if larger else linked
    return chosen.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    own = links.groupBy("a").agg(F.min("b").alias("b"))
    return _star(links, larger=False).union(own).distinct()
