"""Marketplace listing plans: entries, variant groups and what they produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import market, merge, tags, variants
from shelfwise.operators.hierarchy import target_categories
from shelfwise.plans.inputs import catalog_of, responses_of
from shelfwise.session import cut_lineage
from shelfwise.sources.landed import usable

LISTING_KEYS = ("Items", "pageCount", "meta.category_id")


def listing_entries(responses: DataFrame, required=LISTING_KEYS,
                    drop_repeats: bool = True, reused: bool = False,
                    dedupe: bool = True) -> DataFrame:
    """Listing entries of usable listing pages; ``dedupe`` as in :func:`usable`.

    ``reused``: the caller reads the entries more than once (for example to group them and
    join the groups back), so they are parsed once and written to the shared checkpoint folder
    rather than parsed again by every reader.
    """
    entries = market.listing_entries(usable(responses, "listing", required, dedupe=dedupe),
                                     drop_repeats)
    return cut_lineage(entries) if reused else entries


def _grouped(spark: SparkSession, folder: str):
    """The catalog, all listing entries (parsed once, as grouping reads them twice) and their groups."""
    catalog = catalog_of(spark, folder)
    entries = listing_entries(responses_of(spark, folder), reused=True)
    groups = variants.variant_groups(entries, catalog.product, catalog.product_category)
    return catalog, entries, groups


def keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First entry of each offer over all listing entries, by arrival and position."""
    entries = listing_entries(responses_of(spark, folder), drop_repeats=False, dedupe=False)
    rows = entries.filter(F.col("offer_id").isNotNull()).select(
        F.col("offer_id").alias("id"), "seq", "pos", F.col("price").alias("site_price"))
    return merge.keep_first(rows, ["id"], ["seq", "pos"]).select(
        "id", "seq", F.col("pos").cast("int"), "site_price")


def match_stored_product(spark: SparkSession, folder: str) -> DataFrame:
    """For each listing variant key, the stored product it must join (or null)."""
    catalog = catalog_of(spark, folder)
    entries = listing_entries(responses_of(spark, folder), dedupe=False)
    return variants.match_stored_product(entries, catalog.product, catalog.product_category)


def group_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed offer with its product id and whether it founded that product."""
    catalog = catalog_of(spark, folder)
    entries = listing_entries(responses_of(spark, folder), reused=True, dedupe=False)
    return variants.group_variants(entries, catalog.product, catalog.product_category)


def listing_products(spark: SparkSession, folder: str) -> DataFrame:
    """One new product per founding listing."""
    _, entries, groups = _grouped(spark, folder)
    return market.founder_products(variants.founders(entries, groups)).drop("modified_at")


def listing_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing entry as an offer of its variant group's product."""
    _, entries, groups = _grouped(spark, folder)
    assigned = variants.assign_products(entries, groups)
    return assigned.select("seq", F.col("offer_id").alias("id"), "product_id", "item_code",
                           F.col("price").alias("site_price"),
                           F.col("item_url").alias("product_url"),
                           F.col("item_name").alias("name"))


def listing_images(spark: SparkSession, folder: str) -> DataFrame:
    """Image URLs of each newly founded product, cut before any query string."""
    _, entries, groups = _grouped(spark, folder)
    return market.founder_images(variants.founders(entries, groups))


def ancestor_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each new product to its listing's category and all that category's ancestors."""
    catalog, entries, groups = _grouped(spark, folder)
    return variants.founder_category_links(variants.founders(entries, groups), catalog.category)


def _tags_and_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Known tag ids (stored, or named in the listings) and every entry's offer-tag pairs.

    Both come from the same listing pages, which are parsed once and checkpointed.
    """
    docs = cut_lineage(usable(responses_of(spark, folder), "listing", ("Items",)))
    named = market.tag_rows(docs, "TagInformation").select("id")
    known = catalog_of(spark, folder).tag.select("id").unionByName(named)
    pairs = market.entry_tag_pairs(market.listing_entries(docs, drop_repeats=False))
    return known, pairs


def known_tag_links(spark: SparkSession, folder: str) -> DataFrame:
    """Offer-tag links whose tag is stored or named in the same listing data."""
    known, pairs = _tags_and_pairs(spark, folder)
    return tags.known_tag_links(pairs, known)


def unknown_tag_links(spark: SparkSession, folder: str) -> DataFrame:
    """Offer-tag pairs whose tag is unknown; their tag ids are the tag documents to request."""
    known, pairs = _tags_and_pairs(spark, folder)
    return tags.unknown_tag_links(pairs, known)


def tag_document_rows(responses: DataFrame) -> DataFrame:
    """Tag rows of tag documents, ordered by ``(seq, gpos, tpos)``."""
    return market.tag_rows(usable(responses, "tag"), "tagGroups")


def resolve_pending_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pending links, each marked released (its tag arrived) or still pending."""
    responses = responses_of(spark, folder)
    catalog = catalog_of(spark, folder)
    arrived = catalog.tag.select("id").unionByName(tag_document_rows(responses).select("id"))
    return tags.resolve_pending_links(catalog.pending, arrived)


def tag_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group rows and member-tag rows from listing pages and tag documents."""
    responses = responses_of(spark, folder)
    listing = market.tag_rows(usable(responses, "listing", ("TagInformation",)),
                              "TagInformation")
    return (listing.unionByName(tag_document_rows(responses))
            .select("id", "name", "group_id").distinct())


def genre_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category rows of every genre document: the current genre and its children."""
    return market.genre_categories(usable(responses_of(spark, folder), "genre"))


def variant_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Offers per variant group, with the group's shop and catch copy, largest first.

    One row per ``(category_id, product_id)``. Very large groups usually mean many listings
    share an empty or generic catch copy and are being merged into one product. The counts are
    a map-side-combined aggregate, so a shop holding most listings is still counted on every
    executor.
    """
    catalog = catalog_of(spark, folder)
    entries = listing_entries(responses_of(spark, folder), reused=True, dedupe=False)
    assigned = variants.assign_products(entries, variants.variant_groups(
        entries, catalog.product, catalog.product_category))
    latest = F.max_by(F.struct("product_id", "shop_code", "catch_copy"), F.struct("seq", "pos"))
    per_offer = (assigned.groupBy("category_id", "offer_id").agg(latest.alias("l"))
                 .select("category_id", "offer_id", "l.product_id", "l.shop_code",
                         "l.catch_copy"))
    return (per_offer.groupBy("category_id", "product_id")
            .agg(F.count("*").alias("offers"), F.min("shop_code").alias("shop_code"),
                 F.min("catch_copy").alias("catch_copy"))
            .orderBy(F.desc("offers"), "category_id", "product_id"))


def category_leaf_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per target marketplace category, the listing pages planned and landed and the products found.

    Shows which parts of the tree ingestion has not reached. All pages that the shop has are
    planned, without a cap; a page that was fetched twice counts once.
    """
    catalog = catalog_of(spark, folder)
    targets = (target_categories(spark, catalog.category).filter(F.col("site") == "market")
               .select("category_id"))
    pages = usable(responses_of(spark, folder), "listing", LISTING_KEYS, dedupe=False).select(
        F.col("meta").getItem("category_id").alias("category_id"), "seq",
        F.col("meta").getItem("page_num").alias("page_num"), F.col("doc.pageCount").alias("count"))
    planned = pages.filter(F.col("page_num") == "1").groupBy("category_id").agg(
        F.max_by("count", "seq").alias("count"))
    page = F.expr("try_cast(page_num as int)")
    landed = (pages.filter(page.cast("string") == F.col("page_num"))
              .select("category_id", page.alias("page")).distinct())
    bound = F.greatest(F.lit(1), F.coalesce("count", F.lit(1)))
    reached = (targets.join(planned, "category_id", "left")
               .select("category_id", bound.cast("int").alias("pages_planned"))
               .join(landed, "category_id", "left").groupBy("category_id", "pages_planned")
               .agg(F.count_if(F.col("page").between(1, F.col("pages_planned"))).cast("int")
                    .alias("pages_landed")))
    entries = listing_entries(responses_of(spark, folder), reused=True, dedupe=False)
    groups = variants.variant_groups(entries, catalog.product, catalog.product_category)
    products = variants.assign_products(entries, groups).groupBy("category_id").agg(
        F.count_distinct("product_id").alias("products"))
    return reached.join(products, "category_id", "left").fillna(0, ["products"])
