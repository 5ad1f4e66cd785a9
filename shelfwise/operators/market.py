"""Marketplace payloads: genre documents, listing pages and tag documents, flattened.

Inputs are usable, decoded responses (see ``shelfwise.sources.landed``): envelope columns plus
``doc``. Work inside one response (position numbering, dropping a repeated item code) uses
array functions on that row, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import namespaced

SITE = "market"


def _rows(items: Column) -> Column:
    """An array column, or an empty array when it is null."""
    return F.coalesce(items, F.array())


def genre_categories(genres: DataFrame) -> DataFrame:
    """``(seq, pos, id, name, parent_id, level)`` from each genre document.

    Position 0 is the current genre, whose parent is the last element of ``parents`` (null when
    there are none); positions 1.. are its children in array order, whose parent is the current
    genre. Elements without an id give no row. Both kinds of row come out of one array per
    document, so each document is parsed once.
    """
    cur = F.col("doc.current")
    current_id = namespaced(SITE, cur.getField("genreId"))
    last_parent = F.try_element_at(F.col("doc.parents"), F.lit(-1)).getField("genreId")
    head = F.struct(F.lit(0).alias("pos"), current_id.alias("id"),
                    cur.getField("genreName").alias("name"),
                    namespaced(SITE, last_parent).alias("parent_id"),
                    cur.getField("genreLevel").alias("level"))
    kids = F.transform(_rows(F.col("doc.children")), lambda c, i: F.struct(
        (i + 1).alias("pos"), namespaced(SITE, c.getField("genreId")).alias("id"),
        c.getField("genreName").alias("name"), current_id.alias("parent_id"),
        c.getField("genreLevel").alias("level")))
    return (genres.select("seq", F.explode(F.concat(F.array(head), kids)).alias("r"))
            .select("seq", "r.pos", "r.id", "r.name", "r.parent_id", "r.level")
            .filter(F.col("id").isNotNull()))


def tag_rows(docs: DataFrame, array_field: str) -> DataFrame:
    """``(seq, gpos, tpos, id, name, group_id)`` from an array of tag groups.

    Each group gives a row with ``tpos = -1`` and no ``group_id``; each member tag a row with its
    index. Ordering by ``(seq, gpos, tpos)`` puts groups in array order and a group before its
    tags. Rows without an id are dropped. A group and its members come out of one array, so
    each document is parsed once.
    """
    groups = docs.select("seq", F.posexplode(F.col(f"doc.{array_field}")).alias("gpos", "g"))
    group_id = namespaced(SITE, F.col("g.tagGroupId"))
    head = F.struct(F.lit(-1).alias("tpos"), group_id.alias("id"),
                    F.col("g.tagGroupName").alias("name"),
                    F.lit(None).cast("string").alias("group_id"))
    members = F.transform(_rows(F.col("g.tags")), lambda t, i: F.struct(
        i.alias("tpos"), namespaced(SITE, t.getField("tagId")).alias("id"),
        t.getField("tagName").alias("name"), group_id.alias("group_id")))
    return (groups.select("seq", "gpos", F.explode(F.concat(F.array(head), members)).alias("r"))
            .select("seq", "gpos", "r.tpos", "r.id", "r.name", "r.group_id")
            .filter(F.col("id").isNotNull()))


def listing_entries(listings: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """One row per listing entry with its response context.

    Columns: ``seq, fetched_at, category_id, page_num, pos`` (index in ``Items``), ``offer_id``
    (``market_<itemCode>``) and the item fields. With ``drop_repeats`` a repeated item code
    inside one response keeps only its first entry; this is decided on the array itself.
    """
    items = F.col("doc.Items")
    indexed = F.transform(items, lambda x, i: F.struct(i.alias("pos"), x.alias("e")))
    if drop_repeats:
        codes = items.getField("itemCode")
        indexed = F.filter(indexed, lambda s: F.array_position(codes, s.getField("e")
                                                               .getField("itemCode"))
                           == s.getField("pos") + 1)
    e = F.col("x.e")
    return (listings.select("seq", "fetched_at", F.col("meta").getItem("category_id")
                            .alias("category_id"),
                            F.col("meta").getItem("page_num").alias("page_num"),
                            F.explode(indexed).alias("x"))
            .select("seq", "fetched_at", "category_id", "page_num", F.col("x.pos").alias("pos"),
                    namespaced(SITE, e.getField("itemCode")).alias("offer_id"),
                    e.getField("itemCode").alias("item_code"),
                    e.getField("itemName").alias("item_name"),
                    e.getField("itemCaption").alias("item_caption"),
                    e.getField("catchcopy").alias("catch_copy"),
                    e.getField("shopCode").alias("shop_code"),
                    e.getField("shopUrl").alias("shop_url"),
                    e.getField("itemUrl").alias("item_url"),
                    e.getField("itemPrice").alias("price"),
                    e.getField("reviewAverage").alias("rating"),
                    e.getField("reviewCount").alias("reviews"),
                    e.getField("mediumImageUrls").alias("medium_images"),
                    e.getField("smallImageUrls").alias("small_images"),
                    e.getField("tagIds").alias("tag_ids")))


def entry_tag_pairs(entries: DataFrame) -> DataFrame:
    """``(seq, pos, tpos, productinventory_id, tag_id, fetched_at)`` per element of ``tagIds``."""
    return (entries.select("seq", "pos", "fetched_at", "offer_id",
                           F.posexplode("tag_ids").alias("tpos", "t"))
            .select("seq", "pos", "tpos", F.col("offer_id").alias("productinventory_id"),
                    namespaced(SITE, F.col("t")).alias("tag_id"), "fetched_at")
            .filter(F.col("productinventory_id").isNotNull() & F.col("tag_id").isNotNull()))


def founder_images(founders: DataFrame) -> DataFrame:
    """``(product_id, url)``: a founder's medium images, or small ones when those are missing.

    Each URL is cut before its first ``?``; empty results give no row.
    """
    chosen = F.when(F.size("medium_images") > 0, F.col("medium_images")).otherwise(
        F.col("small_images"))
    return (founders.select(F.col("offer_id").alias("product_id"), F.explode(chosen).alias("u"))
            .select("product_id", F.substring_index("u", "?", 1).alias("url"))
            .filter(F.col("url").isNotNull() & (F.col("url") != ""))
            .distinct())


def founder_products(founders: DataFrame, *order: str) -> DataFrame:
    """Product rows of founding listings (``can_choose_tags`` false, ``modified_at`` fetched_at).

    Columns in ``order`` are kept beside them."""
    return founders.select(
        F.col("offer_id").alias("id"), F.col("item_name").alias("name"),
        F.col("item_caption").alias("description"),
        F.col("rating").alias("site_avg_rating"), F.col("reviews").alias("site_reviews_count"),
        "shop_code", "shop_url", "catch_copy", F.lit(False).alias("can_choose_tags"),
        F.col("fetched_at").alias("modified_at"), *order)
