"""Plans that apply one table-maintenance operator to the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import apparel, freshness, market, merge, variants
from shelfwise.operators.hierarchy import category_ancestors, nearest_level
from shelfwise.plans.inputs import catalog_of, responses_of
from shelfwise.plans.jobs import open_store
from shelfwise.schemas import OFFER, PRODUCT
from shelfwise.session import cut_lineage, new_run_dir
from shelfwise.sources.landed import decode_responses, usable


def _listing_rows(responses: DataFrame, required=("Items",), drop_repeats=True,
                  dedupe=False) -> DataFrame:
    return market.listing_entries(usable(responses, "listing", required, dedupe=dedupe),
                                  drop_repeats)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Record every listing entry's link to an unknown tag as pending, appending only.

    The new rows are written to a new folder of the pending table in a fresh store version;
    the stored files are never rewritten. Returns the table as it reads afterwards.
    """
    responses = responses_of(spark, folder)
    catalog = catalog_of(spark, folder)
    pairs = market.entry_tag_pairs(_listing_rows(responses, drop_repeats=False, dedupe=True))
    new = (pairs.join(catalog.tag.select(F.col("id").alias("tag_id")), "tag_id", "left_anti")
           .select("productinventory_id", "tag_id", F.col("fetched_at").alias("first_seen")))
    store = open_store(spark, new_run_dir(spark, "append_rows"), folder)
    return store.commit({}, meta={"job": "append_pending"},
                        appended={"pending_tag_links": new}).pending


def update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Update stored offers from listing entries; unmatched entries are ignored.

    An entry that its page repeats can still supply a value that the first one lacks.
    """
    rows = _listing_rows(responses_of(spark, folder), drop_repeats=False).select(
        F.col("offer_id").alias("id"), "seq", "pos", F.col("price").alias("site_price"),
        F.col("item_url").alias("product_url"), F.col("item_name").alias("name"))
    latest = merge.latest_values(rows.filter(F.col("id").isNotNull()), ["id"],
                                 ["site_price", "product_url", "name"])
    return merge.update_rows(catalog_of(spark, folder).offer, latest, ["id"])


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Insert or update stored products from apparel detail responses."""
    details = usable(responses_of(spark, folder), "detail")
    rows = (apparel.detail_products(details).withColumn("modified_at", F.col("fetched_at"))
            .withColumn("pos", F.lit(0)))
    cols = [c for c in PRODUCT.columns if c not in ("id", "is_active", "catch_copy")]
    latest = merge.latest_values(rows, ["id"], cols)
    return merge.upsert_rows(catalog_of(spark, folder).product, latest, PRODUCT,
                             defaults={"is_active": F.lit(True)})


def insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Insert tags named in listings and tag documents that the tag table lacks."""
    responses = responses_of(spark, folder)
    rows = market.tag_rows(usable(responses, "listing", ("TagInformation",)), "TagInformation") \
        .unionByName(market.tag_rows(usable(responses, "tag"), "tagGroups"))
    return merge.insert_missing(catalog_of(spark, folder).tag, rows, ["id"],
                                ("seq", "gpos", "tpos"))


def delete_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stored offers left after removing those of delisted products."""
    rechecks = decode_responses(responses_of(spark, folder), "recheck", required=())
    ids = freshness.delisted(freshness.latest_recheck(rechecks))
    return merge.delete_by_key(catalog_of(spark, folder).offer, ids, "product_id", "product_id")


def prune_images(spark: SparkSession, folder: str) -> DataFrame:
    """Stored images with each refreshed apparel product's list replaced by its freshest one."""
    details = usable(responses_of(spark, folder), "detail", ("result.images", "meta.item_code"))
    lists = apparel.detail_image_lists(details).filter(F.size("urls") > 0)
    fresh = (merge.keep_last(lists, ["product_id"], ["seq"])
             .select("product_id", F.explode("urls").alias("url")))
    return merge.prune_images(catalog_of(spark, folder).product_image, fresh)


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each incoming listed offer labelled insert or update against the stored offers."""
    rows = _listing_rows(responses_of(spark, folder), drop_repeats=False).select(
        F.col("offer_id").alias("id")).filter(F.col("id").isNotNull())
    return merge.classify_changes(rows, catalog_of(spark, folder).offer, OFFER)


def substitute_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Recheck item codes replaced by the stored offer id, or rejected with a reason."""
    rechecks = decode_responses(responses_of(spark, folder), "recheck", required=())
    rows = rechecks.select("seq", F.col("meta").getItem("item_code").alias("item_code"))
    out = merge.substitute_keys(rows, "item_code", catalog_of(spark, folder).offer,
                                "item_code", "id", out="offer_id")
    return out.select("seq", "item_code", "offer_id", "reason")


def conform_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages as column batches (one array per offer field), conformed to offer rows.

    Each usable listing response becomes one batch of parallel arrays; fields the offer table
    declares are kept in declared order and zipped into rows, and batches whose arrays differ in
    length are rejected whole. Returns the conformed rows with ``status`` ``accepted``, plus one
    ``rejected`` row per rejected batch.
    """
    listings = usable(responses_of(spark, folder), "listing")
    items = F.col("doc.Items")
    batches = listings.select(
        "seq",
        F.transform(items, lambda x: F.concat(F.lit("market_"), x.getField("itemCode")))
        .alias("id"),
        F.transform(items, lambda x: x.getField("itemCode")).alias("item_code"),
        F.transform(items, lambda x: x.getField("itemPrice")).alias("site_price"),
        F.transform(items, lambda x: x.getField("itemUrl")).alias("product_url"),
        F.transform(items, lambda x: x.getField("itemName")).alias("name"))
    rows, rejects = merge.conform_batch(batches, OFFER)
    accepted = rows.select("seq", "pos", *[c for c in OFFER.columns if c in rows.columns],
                           F.lit("accepted").alias("status"), F.lit(None).cast("string")
                           .alias("reason"))
    rejected = rejects.select("seq", F.lit(None).cast("int").alias("pos"),
                              *[F.lit(None).cast(OFFER.schema[c].dataType).alias(c)
                                for c in OFFER.columns if c in rows.columns],
                              F.lit("rejected").alias("status"), "reason")
    return accepted.unionByName(rejected)


def offer_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marketplace offers whose latest listed price differs from the stored one."""
    rows = _listing_rows(responses_of(spark, folder)).select(
        F.col("offer_id").alias("id"), "seq", "pos", F.col("price").alias("new_price"))
    latest = merge.keep_last(rows.filter(F.col("id").isNotNull()), ["id"],
                             ["seq", -F.col("pos")]).filter(F.col("new_price").isNotNull())
    stored = catalog_of(spark, folder).offer.select("id", F.col("site_price").alias("old_price"))
    return (stored.join(latest.select("id", "new_price"), "id")
            .filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select("id", "old_price", "new_price"))


def category_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level marketplace category: grouped products, offers and their price range.

    Grouping ignores the stored catalog (every group founds its own product). Offers count once
    per category, at the price of their latest entry.
    """
    catalog = catalog_of(spark, folder)
    # Entries are grouped, joined back to their groups and priced: parse them once.
    entries = cut_lineage(_listing_rows(responses_of(spark, folder),
                                        ("Items", "pageCount", "meta.category_id")))
    groups = variants.variant_groups(entries, None, None)
    assigned = variants.assign_products(entries, groups)
    closure = category_ancestors(spark, catalog.category)
    tops = nearest_level(catalog.category, closure, 1)
    placed = assigned.join(tops, "category_id")
    prices = merge.keep_last(entries.select("offer_id", "seq", "pos", "price")
                             .filter(F.col("offer_id").isNotNull()),
                             ["offer_id"], ["seq", -F.col("pos")])
    per_offer = placed.select("top_id", "offer_id", "product_id").join(
        prices.select("offer_id", "price"), "offer_id")
    summary = per_offer.groupBy("top_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("offer_id").alias("offers"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    names = catalog.category.select(F.col("id").alias("top_id"), "name")
    return (summary.join(names, "top_id", "left")
            .select(F.col("top_id").alias("category_id"), "name", "products", "offers",
                    "min_price", "max_price"))
