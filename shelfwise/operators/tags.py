"""Offer-to-tag links and tags that arrive late.

A listing names tag ids that the tag table may not hold yet. Links to known tags are written at
once; the others wait in the pending table until a tag document brings their tag, and one
arriving tag releases every link that waits for it. Tag tables are vocabularies; link tables grow
with the data, and one tag may hold a large share of all links, so links are only ever joined
against the (small) set of tag ids, never grouped by tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_tag_links(pairs: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Distinct ``(productinventory_id, tag_id)`` pairs whose tag is known."""
    known = known_ids.select(F.col("id").alias("tag_id")).distinct()
    return (pairs.select("productinventory_id", "tag_id").distinct()
            .join(known, "tag_id", "left_semi").select("productinventory_id", "tag_id"))


def unknown_tag_links(pairs: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Distinct ``(productinventory_id, tag_id)`` pairs whose tag is not known."""
    known = known_ids.select(F.col("id").alias("tag_id")).distinct()
    return (pairs.select("productinventory_id", "tag_id").distinct()
            .join(known, "tag_id", "left_anti").select("productinventory_id", "tag_id"))


def resolve_pending_links(pending: DataFrame, arrived_ids: DataFrame) -> DataFrame:
    """Each distinct pending pair with ``status`` ``released`` (its tag arrived) or ``pending``."""
    arrived = arrived_ids.select(F.col("id").alias("tag_id")).distinct().withColumn(
        "_arrived", F.lit(True))
    return (pending.select("productinventory_id", "tag_id").distinct()
            .join(arrived, "tag_id", "left")
            .select("productinventory_id", "tag_id",
                    F.when(F.col("_arrived"), F.lit("released")).otherwise(F.lit("pending"))
                    .alias("status")))
