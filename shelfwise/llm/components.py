"""Connected components of large link tables, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is its component's smallest node.

    Each round first links every node's larger neighbours to its smallest neighbour, then does the
    same for its smaller ones. Components shrink to stars around their smallest node in about
    log(n) rounds, and the number of links never grows. Each round is written to the shared folder,
    so a lost executor costs one round's tasks at most. Links to itself and repeated links are
    allowed; null ends are ignored.
    """
    links = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _summary(links)) != before:
        before = now
        links = cut_lineage(_to_smaller(_to_smallest(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest among the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return (both.join(smallest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(smallest, "a").where("b != low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    return smallest.select("a", F.col("low").alias("b")).union(others).distinct()
