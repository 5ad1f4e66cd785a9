"""Retiring categories that the shops' own trees no longer name.

A category is live if it can be reached from the top of its shop's tree. Stored rows stand in where a shop
sends no document: below a marketplace genre that was never fetched, and below the three levels that the
apparel taxonomy covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import namespaced
from shelfwise.operators.apparel import taxonomy_categories
from shelfwise.operators.worklists import ROOT_GENRE
from shelfwise.session import cut_lineage


def genre_children(genres: DataFrame) -> DataFrame:
    """``(parent_id, children)``: what the latest document of each genre names, empty if it names none."""
    named = F.coalesce("doc.children.genreId", F.array().cast("array<string>"))
    return (genres.select(namespaced("market", "doc.current.genreId").alias("parent_id"), "seq",
                          F.transform(named, lambda g: namespaced("market", g)).alias("children"))
            .where("parent_id is not null")
            .groupBy("parent_id").agg(F.max_by("children", "seq").alias("children")))


def reachable(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id)``: the roots and all below them, along ``(parent_id, id)``.

    Each round follows only what the last one found, so cycles end and an id with several parents is
    followed once. The rounds are as many as the tree has levels.
    """
    found = newest = cut_lineage(roots.select("id").where("id is not null").distinct())
    while not newest.isEmpty():
        below = newest.select(F.col("id").alias("parent_id")).join(edges, "parent_id")
        newest = cut_lineage(below.select("id").where("id is not null").distinct().join(found, "id", "left_anti"))
        found = found.unionByName(newest)
    return found


def retired_categories(genres: DataFrame, taxonomies: DataFrame, category: DataFrame) -> DataFrame:
    """``(id)`` of the stored categories of both shops that are not live.

    ``genres`` and ``taxonomies`` are usable responses. Without a taxonomy no apparel category is retired.
    """
    documents = cut_lineage(genre_children(genres))
    newest = taxonomies.orderBy(F.desc("seq")).limit(1)
    listed = cut_lineage(taxonomy_categories(newest).select("id"))
    apparel = F.col("id").startswith("apparel_")
    if newest.isEmpty():
        listed = category.where(apparel).select("id")

    stored = category.select("parent_id", "id", "level")
    unfetched = (stored.where(F.col("parent_id").startswith("market_"))
                 .join(documents.select("parent_id"), "parent_id", "left_anti"))
    deeper = stored.where(apparel & (F.col("level") > 3))
    edges = cut_lineage(
        documents.select("parent_id", F.explode("children").alias("id"))
        .unionByName(unfetched.select("parent_id", "id")).unionByName(deeper.select("parent_id", "id")))
    top = category.sparkSession.range(1).select(F.lit(f"market_{ROOT_GENRE}").alias("id"))
    live = reachable(top.unionByName(listed), edges)
    return (category.where(apparel | F.col("id").startswith("market_")).select("id").distinct()
            .join(live, "id", "left_anti"))
