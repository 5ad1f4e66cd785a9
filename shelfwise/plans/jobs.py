"""The catalog jobs: each turns landed responses into the next version of the catalog.

A job is split in two. ``compute_*`` takes landed responses and a catalog and returns a
:class:`JobResult` (the next state of every table it changes, rows to append, quarantined
responses and its report). ``run_job`` commits a result to a :class:`CatalogStore` as one
complete version.

A job writes several tables from the same parsed responses. So that the JSON is parsed (and the
variant groups, founders or SKU entries found) once rather than once per table, a job writes those hubs
to the shared checkpoint folder as it computes them; every table is then derived from files.

The stream chains several ``compute_*`` steps over one micro-batch and commits once.

Jobs by name (see ``JOBS``): ``market_category_tree``, ``apparel_category_tree``,
``market_listing_ingest``, ``apparel_product_ingest``, ``tag_backfill``, ``market_stale_sweep``,
``delist_products``, ``apparel_withdrawal_sweep``, ``category_retirement``, ``catalog_repair``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators import (
    apparel,
    freshness,
    hierarchy,
    market,
    merge,
    repair,
    retirement,
    variants,
    withdrawal,
    worklists,
)
from shelfwise.schemas import CATEGORY, OFFER, PRODUCT, SPECS, TableSpec
from shelfwise.session import cut_lineage, lineage_scope
from shelfwise.sources.catalog import PART_ROWS, Catalog, CatalogStore, Change
from shelfwise.sources.landed import decode_responses, usable

LISTING_KEYS = ("Items", "pageCount", "meta.category_id")
QUARANTINE_COLUMNS = ["seq", "site", "kind", "reason"]


@dataclass
class JobResult:
    """What a job changes. ``output`` is the job's report (for example the new offer table)."""

    changed: dict[str, Change] = field(default_factory=dict)
    appended: dict[str, DataFrame] = field(default_factory=dict)
    extra: dict[str, DataFrame] = field(default_factory=dict)
    output: DataFrame | None = None

    def apply_to(self, catalog: Catalog) -> Catalog:
        """The catalog as it will read after this result is committed (nothing is written)."""
        tables: dict[str, DataFrame | Change] = dict(self.changed)
        for name, rows in self.appended.items():
            tables[name] = catalog.table(name).unionByName(rows.select(*catalog.table(name)
                                                                       .columns))
        return catalog.with_tables(tables)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected responses of a decoded kind: ``(seq, site, kind, reason)``."""
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def _upsert(rows: DataFrame, spec: TableSpec, defaults: dict[str, Column] | None = None) -> Change:
    return Change(rows.select(spec.keys[0]), lambda stored: merge.upsert_rows(stored, rows, spec, defaults))


def insert_tags(rows: DataFrame, order: Sequence[str]) -> Change:
    """Add the tags that the table lacks, each from its first row in this order."""
    return Change(rows.select("id"), lambda stored: merge.insert_missing(stored, rows, ["id"], order))


def _upsert_categories(rows: DataFrame, within: list[str]) -> Change:
    latest = merge.latest_values(rows, ["id"], ["name", "parent_id", "level"], "seq", within)
    return _upsert(latest, CATEGORY, {"deactivated": F.lit(False)})


def _refresh_images(fresh: DataFrame) -> Change:
    return Change(fresh.select("product_id"), lambda stored: merge.prune_images(stored, fresh))


def _delete(ids: DataFrame, field: str) -> Change:
    return Change(ids, lambda stored: merge.delete_by_key(stored, ids, field))


def compute_market_category_tree(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Upsert the genre tree; report the named but unfetched genres as next requests."""
    decoded = decode_responses(responses, "genre")
    genres = decoded.filter(F.col("reason").isNull())
    rows = market.genre_categories(genres)
    category = _upsert_categories(rows, ["pos"])
    return JobResult(changed={"catalog_category": category},
                     extra={"quarantine_genre": quarantine(decoded),
                            "next_genre_requests": worklists.genre_frontier(genres)},
                     output=category.apply(catalog.category))


def compute_apparel_category_tree(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Upsert the three-level apparel taxonomy."""
    decoded = decode_responses(responses, "taxonomy")
    rows = apparel.taxonomy_categories(decoded.filter(F.col("reason").isNull()))
    category = _upsert_categories(rows, ["level", "pos"])
    return JobResult(changed={"catalog_category": category},
                     extra={"quarantine_taxonomy": quarantine(decoded)}, output=category.apply(catalog.category))


def compute_market_listing_ingest(responses: DataFrame, catalog: Catalog,
                                  decided: DataFrame | None = None) -> JobResult:
    """Apply listing pages: group variants, then write products, links, images, tags, offers.

    ``decided`` holds the product of each variant key that earlier batches of a stream settled.
    """
    decoded = cut_lineage(decode_responses(responses, "listing"))
    listings = decoded.filter(F.col("reason").isNull())
    entries = market.listing_entries(listings)
    stored = None if decided is None else variants.with_decided(
        decided, catalog.product, catalog.product_category)
    groups = cut_lineage(variants.variant_groups(entries, catalog.product,
                                                 catalog.product_category, stored))
    founders = cut_lineage(variants.founders(entries, groups))
    assigned = variants.assign_products(entries, groups)

    # Products: founders of groups with no stored match; stored matches stay untouched.
    founded = market.founder_products(founders, "seq", "pos")
    product_cols = [c for c in PRODUCT.columns if c not in ("id", "is_active")]
    product = _upsert(merge.latest_values(founded, ["id"], product_cols), PRODUCT, {"is_active": F.lit(True)})

    links = variants.founder_category_links(founders, catalog.category)
    new_links = links.join(catalog.product_category, ["product_id", "category_id"], "left_anti")
    images = _refresh_images(market.founder_images(founders))

    tag_rows = market.tag_rows(listings, "TagInformation")
    tag = insert_tags(tag_rows, ("seq", "gpos", "tpos"))
    pairs = market.entry_tag_pairs(entries)
    known = tag.apply(catalog.tag).select(F.col("id").alias("tag_id"))
    linked = (pairs.join(known, "tag_id", "left_semi")
              .select("productinventory_id", "tag_id").distinct())
    new_tags = linked.join(catalog.offer_tag, ["productinventory_id", "tag_id"], "left_anti")
    waiting = (pairs.join(known, "tag_id", "left_anti")
               .groupBy("productinventory_id", "tag_id")
               .agg(F.min("fetched_at").alias("first_seen"))
               .join(catalog.pending.select("productinventory_id", "tag_id"),
                     ["productinventory_id", "tag_id"], "left_anti"))

    offer_rows = merge.latest_values(
        assigned.select(F.col("offer_id").alias("id"), "product_id", "item_code",
                        F.col("price").alias("site_price"), F.col("item_url").alias("product_url"),
                        F.col("item_name").alias("name"), "seq", "pos"),
        ["id"], ["product_id", "item_code", "site_price", "product_url", "name"])
    offer = _upsert(offer_rows, OFFER)
    return JobResult(
        changed={"catalog_product": product, "catalog_product_image": images,
                 "catalog_tag": tag, "catalog_offer": offer,
                 "pending_tag_links": Change(waiting.select("productinventory_id"),
                                             lambda stored: stored.unionByName(waiting.select(*stored.columns)))},
        appended={"catalog_product_category": new_links, "catalog_offer_tag": new_tags},
        extra={"quarantine_listing": quarantine(decoded), "variants_seen": groups.where(
            "_solo is null").select("category_id", "shop_code", "catch_copy",
                                    F.col("product_id").alias("stored_id"))},
        output=offer.apply(catalog.offer))


def compute_apparel_product_ingest(responses: DataFrame, catalog: Catalog,
                                   details_state: DataFrame | None = None) -> JobResult:
    """Apply details and SKU documents: products, categories, images, tags, offers, links.

    ``details_state`` holds usable details of earlier batches so a SKU response can find a detail that
    landed before it. With it, the result says how that state changes.
    """
    decoded_details = cut_lineage(decode_responses(responses, "detail"))
    details = decoded_details.filter(F.col("reason").isNull())
    decoded_skus = cut_lineage(decode_responses(responses, "sku"))
    skus = decoded_skus.filter(F.col("reason").isNull())

    rows = apparel.detail_products(details).withColumn("modified_at", F.col("fetched_at")) \
        .withColumn("pos", F.lit(0))
    product_cols = [c for c in PRODUCT.columns if c not in ("id", "is_active", "catch_copy")]
    product = _upsert(merge.latest_values(rows, ["id"], product_cols), PRODUCT, {"is_active": F.lit(True)})

    crumbs = merge.keep_last(apparel.breadcrumb_categories(details), ["id"], ["seq"])
    new_cats = crumbs.select("id", "name", "parent_id", "level", F.lit(False).alias("deactivated"))
    category = Change(crumbs.select("id"), lambda stored: stored.unionByName(
        new_cats.join(stored.select("id"), "id", "left_anti")))
    links = apparel.breadcrumb_links(details)
    new_links = links.join(catalog.product_category, ["product_id", "category_id"], "left_anti")

    lists = apparel.detail_image_lists(details).filter(F.size("urls") > 0)
    fresh = (merge.keep_last(lists, ["product_id"], ["seq"])
             .select("product_id", F.explode("urls").alias("url")))
    images = _refresh_images(fresh)

    seen = context = apparel.detail_context(details)
    if details_state is not None:
        context = seen.unionByName(details_state.select(*seen.columns)).dropDuplicates(["seq"])
    entries = cut_lineage(apparel.sku_entries(skus, context))
    slugged = apparel.slugged_entries(entries)
    offer_rows = merge.keep_last(apparel.sku_offer_rows(slugged), ["id"],
                                 ["seq", -F.col("pos")]).drop("seq", "pos")
    offer = Change(offer_rows.select("id"), lambda stored: stored.join(
        offer_rows.select("id"), "id", "left_anti").unionByName(offer_rows.select(*OFFER.columns)))

    # Order of first appearance: the fixed option groups, then per response its descriptive
    # tags before its colour and size tags.
    order = ["seq", "src", "pos", "sub"]
    tag_rows = (apparel.detail_tags(details).select(
        "seq", F.lit(0).alias("src"), F.col("tpos").alias("pos"), "sub", "id", "name",
        "group_id")
        .unionByName(apparel.option_tag_rows(slugged).select(
            "seq", F.lit(1).alias("src"), "pos", "sub", "id", "name", "group_id"))
        .unionByName(apparel.option_groups(responses.sparkSession).select(
            F.lit(-1).cast("bigint").alias("seq"), F.lit(0).alias("src"), F.lit(0).alias("pos"),
            F.lit(0).alias("sub"), "id", "name", "group_id")))
    tag = insert_tags(tag_rows, order)
    option = apparel.option_links(slugged)
    new_tags = option.join(catalog.offer_tag, ["productinventory_id", "tag_id"], "left_anti")

    rejected_entries = entries.filter(F.col("reason").isNotNull()).select(
        "seq", "pos", "l2_id", "reason")
    unusable = quarantine(decoded_details).unionByName(quarantine(decoded_skus))
    changed = {"catalog_product": product, "catalog_category": category,
               "catalog_product_image": images, "catalog_tag": tag, "catalog_offer": offer}
    if details_state is not None:
        changed["apparel_detail_state"] = _advance_details(details_state, seen, skus)
    return JobResult(
        changed=changed,
        appended={"catalog_product_category": new_links, "catalog_offer_tag": new_tags},
        extra={"quarantine_apparel": unusable, "rejected_sku_entries": rejected_entries},
        output=offer.apply(catalog.offer))


def _advance_details(state: DataFrame, seen: DataFrame, skus: DataFrame) -> Change:
    """Add the details of a batch to the state, and let go of those that nothing waits for.

    Each item keeps its newest detail, so that a SKU response that is fetched again still finds it, and
    older ones until their SKU response has arrived.
    """
    new = seen.withColumn("has_skus", F.lit(False))
    answered = skus.select(F.expr("try_cast(meta['detail_seq'] as bigint)").alias("seq"), F.lit(True).alias("_now")).distinct()
    items = new.select("item_code").unionByName(state.join(answered, "seq", "left_semi").select("item_code"))
    newest = F.max("seq").over(Window.partitionBy("item_code"))

    def advance(stored: DataFrame) -> DataFrame:
        rows = stored.unionByName(new.select(*stored.columns)).join(answered, "seq", "left")
        rows = rows.withColumn("has_skus", F.col("has_skus") | F.coalesce("_now", F.lit(False)))
        return rows.withColumn("_newest", newest).where("seq = _newest or not has_skus").select(*stored.columns)

    return Change(items, advance)


def compute_tag_backfill(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Insert late tags from tag documents and release the links that waited for them."""
    decoded = decode_responses(responses, "tag")
    rows = market.tag_rows(decoded.filter(F.col("reason").isNull()), "tagGroups")
    tag = insert_tags(rows, ("seq", "gpos", "tpos"))
    tags = tag.apply(catalog.tag)
    changed, new_tags = release_pending(catalog, tags.select(F.col("id").alias("tag_id")))
    return JobResult(changed={"catalog_tag": tag, "pending_tag_links": changed},
                     appended={"catalog_offer_tag": new_tags},
                     extra={"quarantine_tag": quarantine(decoded)}, output=tags)


def release_pending(catalog: Catalog, known: DataFrame) -> tuple[Change, DataFrame]:
    """What goes from the pending links once their tag is among the ``known``, and the new offer-tag links."""
    released = (catalog.pending.join(known, "tag_id", "left_semi")
                .select("productinventory_id", "tag_id").distinct())
    new_tags = released.join(catalog.offer_tag, ["productinventory_id", "tag_id"], "left_anti")
    return Change(released.select("productinventory_id"), lambda stored: stored.join(
        released, ["productinventory_id", "tag_id"], "left_anti").select(*stored.columns)), new_tags


def compute_delist_products(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Delete delisted products with their offers, images, category links and tag links."""
    rechecks = decode_responses(responses, "recheck", required=()).filter(
        F.col("status").between(200, 299))
    # Six tables are changed by these ids: they are written once, so the rechecks are read and parsed once.
    ids = cut_lineage(freshness.delisted(freshness.latest_recheck(rechecks)).select(
        F.col("product_id").alias("id")))
    removed = cut_lineage(catalog.offer.join(ids.withColumnRenamed("id", "product_id"), "product_id",
                                             "left_semi").select("id"))
    offer = _delete(removed, "id")
    return JobResult(
        changed={"catalog_product": _delete(ids, "id"), "catalog_offer": offer,
                 "catalog_product_image": _delete(ids, "product_id"),
                 "catalog_product_category": _delete(ids, "product_id"),
                 "catalog_offer_tag": _delete(removed, "productinventory_id"),
                 "pending_tag_links": _delete(removed, "productinventory_id")},
        extra={"delisted_ids": ids},
        output=offer.apply(catalog.offer).select("id", "product_id"))


def compute_market_stale_sweep(responses: DataFrame, catalog: Catalog,
                               as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> JobResult:
    """Find stale products, plan their rechecks (paged by id) and report each outcome."""
    stale = freshness.stale_products(catalog.product, catalog.product_category,
                                     catalog.category, as_of=as_of)
    counts = freshness.stale_counts(catalog.product, catalog.product_category,
                                    catalog.category, as_of=as_of)
    requests = freshness.number_in_order(worklists.recheck_requests(stale), "product_id")
    requests = requests.withColumn("page", (F.col("position") / freshness.PAGE_SIZE)
                                   .cast("int") + 1)
    decoded = decode_responses(responses, "recheck", required=())
    failed = decoded.filter(~F.col("status").between(200, 299) | ~F.col("is_object")).select(
        "seq", "site", "kind",
        F.when(~F.col("status").between(200, 299), F.lit("bad_status"))
        .otherwise(F.lit("bad_json")).alias("reason"))
    good = decoded.filter(F.col("status").between(200, 299) & F.col("is_object"))
    latest = freshness.latest_recheck(good)
    outcome = (stale.select(F.col("id").alias("product_id"))
               .join(latest.select("product_id", "items_state"), "product_id", "left")
               .select("product_id", F.coalesce("items_state", F.lit("unchecked"))
                       .alias("outcome")))
    return JobResult(extra={"stale_counts": counts, "recheck_requests": requests,
                            "quarantine_recheck": failed,
                            "delisted": outcome.filter(F.col("outcome") == "delisted")},
                     output=outcome)


def compute_apparel_withdrawal_sweep(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Report which active apparel products the shop's index still lists; nothing is deleted."""
    decoded = decode_responses(responses, "index")
    pages = cut_lineage(withdrawal.index_pages(decoded))
    return JobResult(extra={"quarantine_index": quarantine(decoded)},
                     output=withdrawal.listing_outcomes(pages, catalog.product, catalog.product_category))


def compute_category_retirement(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Deactivate the categories that the shops' trees no longer name; none is ever switched on."""
    retired = cut_lineage(retirement.retired_categories(
        usable(responses, "genre"), usable(responses, "taxonomy"), catalog.category))
    off = retired.withColumn("deactivated", F.lit(True))
    category = Change(retired, lambda stored: merge.update_rows(stored, off, ["id"]))
    return JobResult(changed={"catalog_category": category}, output=category.apply(catalog.category))


def compute_catalog_repair(responses: DataFrame, catalog: Catalog) -> JobResult:
    """Remove repeated rows and rows without an owner, and restore lost ancestor links of the marketplace.

    The stored tables alone decide; ``responses`` is not read. The report has one row per table and key whose
    number of rows changes.
    """
    links = catalog.product_category.withColumn("stored", F.lit(1)).unionByName(
        repair.lost_ancestors(catalog.product_category, hierarchy.category_ancestors(
            responses.sparkSession, catalog.category)).withColumn("stored", F.lit(0)))
    products = catalog.product.select("id")
    offers = catalog.offer.join(products.withColumnRenamed("id", "product_id"), "product_id", "left_semi").select("id")
    link = ["productinventory_id", "tag_id"]
    checks: dict[str, tuple] = {
        "catalog_category": (catalog.category, ["id"]), "catalog_product": (catalog.product, ["id"]),
        "catalog_offer": (catalog.offer, ["id"], "product_id", products),
        "catalog_product_image": (catalog.product_image, ["product_id", "url"], "product_id", products),
        "catalog_product_category": (links, ["product_id", "category_id"], "product_id", products),
        "catalog_offer_tag": (catalog.offer_tag, link, "productinventory_id", offers),
        "pending_tag_links": (catalog.pending, link, "productinventory_id", offers)}
    changed, reports = {}, []
    for name, (rows, keys, *owner) in checks.items():
        found = cut_lineage(repair.key_changes(rows, keys, *owner))
        changed[name] = Change(found.select(SPECS[name].part_key), lambda stored, rest=(found, keys, *owner):
                               repair.apply_key_changes(stored, *rest))
        reports.append(found.select(F.lit(name).alias("table_name"), F.concat_ws("|", *keys).alias("row_key"),
                                    "rows_before", "rows_after"))
    return JobResult(changed=changed, output=reduce(DataFrame.unionByName, reports))


JOBS: dict[str, Callable[..., JobResult]] = {
    "market_category_tree": compute_market_category_tree,
    "apparel_category_tree": compute_apparel_category_tree,
    "market_listing_ingest": compute_market_listing_ingest,
    "apparel_product_ingest": compute_apparel_product_ingest,
    "tag_backfill": compute_tag_backfill,
    "market_stale_sweep": compute_market_stale_sweep,
    "delist_products": compute_delist_products,
    "apparel_withdrawal_sweep": compute_apparel_withdrawal_sweep,
    "category_retirement": compute_category_retirement,
    "catalog_repair": compute_catalog_repair,
}
#: Jobs whose output is a report of its own, to be kept with the version.
REPORTING = ("market_stale_sweep", "apparel_withdrawal_sweep", "catalog_repair")

# Dependency order of a full refresh: category trees first (the product jobs take their targets
# from them), then ingestion, late tags, and the sweep over the refreshed catalog.
REFRESH_ORDER = ("market_category_tree", "apparel_category_tree", "market_listing_ingest",
                 "apparel_product_ingest", "tag_backfill", "market_stale_sweep")


def run_job(store: CatalogStore, name: str, responses: DataFrame, **params) -> Catalog:
    """Run one job by name on the store's latest version and commit the result.

    The lineage tables the job writes while computing are removed once the version is
    committed; the version holds everything the job produced.
    """
    with lineage_scope(store.spark):
        result = JOBS[name](responses, store.latest(), **params)
        # State that only streams keep from batch to batch.
        extra = {k: v for k, v in result.extra.items() if k != "variants_seen"}
        if name in REPORTING:
            extra["report"] = result.output
        return store.commit(result.changed, meta={"job": name}, extra=extra,
                            appended=result.appended)


def open_store(spark: SparkSession, root: str, base_folder: str | None = None,
               part_rows: int = PART_ROWS) -> CatalogStore:
    """A catalog store at ``root`` whose version 0 is the catalog stored in ``base_folder``."""
    base = Catalog.from_folder(spark, base_folder) if base_folder else None
    return CatalogStore(spark, root, base, part_rows)
