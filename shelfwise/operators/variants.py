"""Variant grouping: which listings are offers of one product.

Listings that share ``(category_id, shop_code, catch_copy)`` exactly are one product. A stored
product with the same shop and catch copy that is linked to the category wins (the smallest id,
so the answer is deterministic); otherwise the group's first listing by ``(seq, pos)`` founds the
product and gives it its id. A listing whose shop or catch copy is null is its own product.

Groups can be very uneven (one shop may own a large share of listings, often with an empty catch
copy), so founders are chosen with a map-side-combined minimum per group and joined back on the group
key; adaptive execution splits any oversized partition of that join. No step collects a group into one
task. The minimum carries a founder's place and id only; captions and images are fetched afterwards, for
founders alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.hierarchy import category_ancestors

GROUP = ["category_id", "shop_code", "catch_copy", "_solo"]
FOUNDER_FIELDS = ["offer_id", "seq", "pos", "fetched_at", "item_code", "item_name",
                  "item_caption", "catch_copy", "shop_code", "shop_url", "rating", "reviews",
                  "medium_images", "small_images"]


def with_group_key(entries: DataFrame) -> DataFrame:
    """Add ``_solo``: the offer id when shop or catch copy is null (a group of its own)."""
    solo = F.when(F.col("shop_code").isNull() | F.col("catch_copy").isNull(), F.col("offer_id"))
    return entries.withColumn("_solo", solo)


def stored_variant_index(product: DataFrame, product_category: DataFrame) -> DataFrame:
    """``(category_id, shop_code, catch_copy, stored_id)``: smallest stored product per key."""
    keyed = (product.filter(F.col("shop_code").isNotNull() & F.col("catch_copy").isNotNull())
             .select(F.col("id").alias("product_id"), "shop_code", "catch_copy"))
    return (keyed.join(product_category.select("product_id", "category_id"), "product_id")
            .groupBy("category_id", "shop_code", "catch_copy")
            .agg(F.min("product_id").alias("stored_id")))


def match_stored_product(entries: DataFrame, product: DataFrame,
                         product_category: DataFrame) -> DataFrame:
    """``(category_id, shop_code, catch_copy, stored_id)`` per distinct listing key.

    Keys with a null shop or catch copy are left out; ``stored_id`` is null without a match.
    """
    keys = (entries.filter(F.col("shop_code").isNotNull() & F.col("catch_copy").isNotNull())
            .select("category_id", "shop_code", "catch_copy").distinct())
    index = stored_variant_index(product, product_category)
    return keys.join(index, ["category_id", "shop_code", "catch_copy"], "left")


def with_decided(decided: DataFrame, product: DataFrame, product_category: DataFrame) -> DataFrame:
    """The stored variant index, in which earlier decisions come first.

    ``decided`` holds ``category_id, shop_code, catch_copy, stored_id``. Products that it names are
    known by these keys only, whatever their stored catch copy has become since.
    """
    others = product.join(decided.select(F.col("stored_id").alias("id")), "id", "left_anti")
    return decided.unionByName(stored_variant_index(others, product_category).join(
        decided, ["category_id", "shop_code", "catch_copy"], "left_anti"))


def variant_groups(entries: DataFrame, product: DataFrame | None,
                   product_category: DataFrame | None, stored: DataFrame | None = None) -> DataFrame:
    """One row per variant group: its key, ``stored_id``, ``product_id`` and its founder's place.

    ``entries`` come from ``listing_entries``. The founder is named by ``f_seq``, ``f_pos`` and ``f_offer_id``. Without a
    stored catalog (``product`` is None) every group founds its own product. ``stored`` replaces the
    variant index of the stored catalog.
    """
    keyed = with_group_key(entries)
    groups = keyed.groupBy(*GROUP).agg(F.min(F.struct("seq", "pos", "offer_id")).alias("f"))
    if product is None or product_category is None:
        groups = groups.withColumn("stored_id", F.lit(None).cast("string"))
    else:
        if stored is None:
            stored = stored_variant_index(product, product_category)
        groups = groups.join(stored, ["category_id", "shop_code", "catch_copy"], "left")
    return groups.select(
        *GROUP, "stored_id",
        F.coalesce("stored_id", F.col("f.offer_id")).alias("product_id"),
        *[F.col(f"f.{c}").alias(f"f_{c}") for c in ("seq", "pos", "offer_id")])


def assign_products(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries with ``product_id`` and ``is_founder`` from their group."""
    keyed = with_group_key(entries)
    slim = groups.select(*[F.col(c).alias(f"_g_{c}") for c in GROUP],
                         F.col("product_id").alias("_g_product_id"),
                         F.col("stored_id").alias("_g_stored_id"),
                         F.col("f_offer_id").alias("_g_fid"))
    joined = keyed.join(slim, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in GROUP])
    founder = F.col("_g_stored_id").isNull() & (F.col("offer_id") == F.col("_g_fid"))
    return joined.select(*entries.columns, F.col("_g_product_id").alias("product_id"),
                         founder.alias("is_founder"))


def founders(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries that found groups without a stored match. Each response counts once in ``entries``."""
    places = groups.filter(F.col("stored_id").isNull()).select(F.col("f_seq").alias("seq"), F.col("f_pos").alias("pos"))
    return entries.join(places, ["seq", "pos"], "left_semi").select("category_id", *FOUNDER_FIELDS)


def group_variants(entries: DataFrame, product: DataFrame,
                   product_category: DataFrame) -> DataFrame:
    """``(category_id, id, product_id, is_founder)`` per distinct listed ``(category_id, id)``.

    When one offer sits in several groups of a category (its shop or catch copy changed
    between responses), its latest entry decides.
    """
    groups = variant_groups(entries, product, product_category)
    assigned = assign_products(entries, groups)
    latest = F.max_by(F.struct("product_id", "is_founder"), F.struct("seq", "pos"))
    return (assigned.groupBy("category_id", F.col("offer_id").alias("id"))
            .agg(latest.alias("l"))
            .select("category_id", "id", "l.product_id", "l.is_founder"))


def founder_category_links(founders: DataFrame, category: DataFrame) -> DataFrame:
    """``(product_id, category_id)``: founders to their listing category and its ancestors."""
    closure = category_ancestors(category.sparkSession, category)
    own = founders.select(F.col("offer_id").alias("product_id"), "category_id")
    up = (own.join(closure.filter(F.col("depth") > 0), "category_id")
          .select("product_id", F.col("ancestor_id").alias("category_id")))
    return own.unionByName(up).filter(F.col("category_id").isNotNull()).distinct()
