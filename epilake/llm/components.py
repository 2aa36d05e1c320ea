"""Connected components of a graph of links, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (its lowest id) for each id in ``links`` (columns ``a`` and ``b``).

    Each round joins every id's larger neighbours and then its smaller ones to
    the lowest id among them, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. Links with a null or from an id to
    itself are ignored.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()) != before:
        before = state
        edges = cut_lineage(_to_lowest(_to_lowest(edges, larger=True), larger=False).distinct())
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(roots)


def _to_lowest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger or the smaller neighbours of each id to the lowest of its neighbours and itself."""
    near = edges.union(edges.select("v", "u")) if larger else edges
    lowest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = near.join(lowest, "u")
    if larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
