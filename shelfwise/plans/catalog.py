"""Plans over the stored catalog: category trees, freshness, work lists and health checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import native_id, site_of
from shelfwise.operators import freshness, hierarchy, worklists
from shelfwise.plans.inputs import catalog_of, responses_of
from shelfwise.sources.catalog import scan_catalog as scan_table
from shelfwise.session import new_run_dir
from shelfwise.sources.landed import decode_responses as decode_kind
from shelfwise.sources.landed import response_status, usable


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every category's chain of ancestors, safe against cycles and dangling parents."""
    return hierarchy.category_ancestors(spark, catalog_of(spark, folder).category)


def active_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's active top-level categories."""
    return hierarchy.active_roots(catalog_of(spark, folder).category)


def leaf_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Active childless categories below each active top-level category."""
    return hierarchy.leaf_categories(spark, catalog_of(spark, folder).category)


def target_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The categories to ingest: distinct leaves under all active roots of each site."""
    return hierarchy.target_categories(spark, catalog_of(spark, folder).category)


def category_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Categories whose parent chain loops back to themselves."""
    return hierarchy.category_cycles(spark, catalog_of(spark, folder).category)


def category_subtree_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products linked to each category or anything below it."""
    catalog = catalog_of(spark, folder)
    return hierarchy.subtree_counts(spark, catalog.category, catalog.product_category)


def approx_category_product_counts(spark: SparkSession, folder: str,
                                   rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct products in each top-level category's subtree.

    Links are mapped to top-level ancestors with one join against the closure and counted with
    a mergeable sketch, so no distinct set is ever materialised.
    """
    catalog = catalog_of(spark, folder)
    closure = hierarchy.category_ancestors(spark, catalog.category)
    tops = catalog.category.filter(F.col("level") == 1).select(
        F.col("id").alias("ancestor_id")).distinct()
    up = closure.join(tops, "ancestor_id").select("category_id", "ancestor_id")
    links = catalog.product_category.select("product_id", "category_id").join(up, "category_id")
    return (links.groupBy(F.col("ancestor_id").alias("category_id"))
            .agg(F.approx_count_distinct("product_id", rsd).cast("double")
                 .alias("products_estimate")))


def scan_catalog(spark: SparkSession, folder: str, site: str = "market") -> DataFrame:
    """The stored products of one site, by the site prefix of their id."""
    return scan_table(catalog_of(spark, folder), "catalog_product", site)


def namespace_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Offer ids split into site and native id (and the native product id)."""
    offer = catalog_of(spark, folder).offer
    return offer.select("id", site_of("id").alias("site"), native_id("id").alias("native_id"),
                        native_id("product_id").alias("native_product_id"))


def _stale(spark: SparkSession, folder: str, as_of: dt.datetime):
    catalog = catalog_of(spark, folder)
    return catalog, (catalog.product, catalog.product_category, catalog.category)


def stale_products(spark: SparkSession, folder: str,
                   as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """Marketplace products not refreshed for 31 days that still sit in an active category."""
    _, tables = _stale(spark, folder, as_of)
    return freshness.stale_products(*tables, as_of=as_of)


def stale_counts(spark: SparkSession, folder: str,
                 as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """Recheck backlog: stale link rows, distinct stale products, pages of one hundred."""
    _, tables = _stale(spark, folder, as_of)
    return freshness.stale_counts(*tables, as_of=as_of)


def approx_stale_counts(spark: SparkSession, folder: str,
                        as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """Recheck backlog with exact link rows and estimated distinct products."""
    _, tables = _stale(spark, folder, as_of)
    return freshness.approx_stale_counts(*tables, as_of=as_of)


def stale_page(spark: SparkSession, folder: str, limit: int = freshness.PAGE_SIZE,
               offset: int = 0, as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """One page of stale product ids in id order."""
    _, tables = _stale(spark, folder, as_of)
    return freshness.stale_page(freshness.stale_products(*tables, as_of=as_of), limit, offset)


def recheck_requests(spark: SparkSession, folder: str,
                     as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """One availability lookup per stale marketplace product, by native item code."""
    _, tables = _stale(spark, folder, as_of)
    return worklists.recheck_requests(freshness.stale_products(*tables, as_of=as_of))


def rechecks_of(responses: DataFrame) -> DataFrame:
    """All recheck responses, decoded with no key required (copies dropped)."""
    return decode_kind(responses, "recheck", required=())


def delisted_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose latest availability recheck returned no items."""
    latest = freshness.latest_recheck(rechecks_of(responses_of(spark, folder)))
    return freshness.delisted(latest)


def genre_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Genres named as children but not fetched yet, starting from the root genre."""
    return worklists.genre_frontier(usable(responses_of(spark, folder), "genre"))


def _site_targets(spark: SparkSession, folder: str, site: str,
                  targets: DataFrame | None = None) -> DataFrame:
    if targets is None:
        targets = hierarchy.target_categories(spark, catalog_of(spark, folder).category)
    return targets.filter(F.col("site") == site)


def numbered_pages(spark: SparkSession, folder: str, max_pages: int = 1,
                   targets: DataFrame | None = None) -> DataFrame:
    """Listing pages to request for each target marketplace category."""
    listings = usable(responses_of(spark, folder), "listing", ("Items", "pageCount"))
    return worklists.numbered_pages(_site_targets(spark, folder, "market", targets), listings,
                                    max_pages)


def offset_pages(spark: SparkSession, folder: str, limit: int = worklists.INDEX_PAGE_SIZE,
                 targets: DataFrame | None = None) -> DataFrame:
    """Index pages to request for each target apparel category."""
    indexes = usable(responses_of(spark, folder), "index", ("result.items", "result.pagination"))
    return worklists.offset_pages(_site_targets(spark, folder, "apparel", targets), indexes,
                                  limit)


def product_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Detail requests from index pages and one SKU request per detail received."""
    responses = responses_of(spark, folder)
    indexes = usable(responses, "index", ("result.items", "result.pagination"))
    return worklists.product_requests(indexes, usable(responses, "detail"))


def next_fetch_worklist(spark: SparkSession, folder: str, max_pages: int = 1) -> DataFrame:
    """Everything to fetch next from both shops, as ``(site, kind, request_key)``.

    ``max_pages`` caps the listing pages per category, and an apparel item without a price group is
    asked for without one. The list is written as a table in the shared folder, where the fetchers pick it up, and is
    returned as read back from that table.
    """
    genres = genre_frontier(spark, folder).select(
        "site", "kind", F.col("genre_id").alias("request_key"))
    targets = hierarchy.target_categories(spark, catalog_of(spark, folder).category)
    pages = numbered_pages(spark, folder, max_pages, targets).select(
        F.lit("market").alias("site"), F.lit("listing").alias("kind"),
        F.concat("category_id", F.lit("#"), F.col("page").cast("string")).alias("request_key"))
    offsets = offset_pages(spark, folder, targets=targets).select(
        F.lit("apparel").alias("site"), F.lit("index").alias("kind"),
        F.concat("category_id", F.lit("#"), F.col("offset").cast("string")).alias("request_key"))
    products = product_requests(spark, folder)
    details = products.filter(F.col("kind") == "detail").select(
        F.lit("apparel").alias("site"), "kind",
        F.concat(F.col("item_code"), F.lit("#"), F.coalesce("price_group", F.lit(""))).alias("request_key"))
    skus = products.filter(F.col("kind") == "sku").select(
        F.lit("apparel").alias("site"), "kind", F.col("detail_seq").cast("string")
        .alias("request_key"))
    rechecks = recheck_requests(spark, folder).select(
        "site", "kind", F.col("product_id").alias("request_key"))
    worklist = (genres.unionByName(pages).unionByName(offsets).unionByName(details)
                .unionByName(skus).unionByName(rechecks)
                .filter(F.col("request_key").isNotNull()).distinct())
    out = f"{new_run_dir(spark, 'next_fetch_worklist')}/worklist"
    worklist.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def decode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed response, accepted or rejected with a reason.

    The rejects are written, with their reason, to a quarantine table in the shared folder; the
    returned status is read back from a written copy, so both come from one pass over the bodies.
    """
    status = response_status(responses_of(spark, folder))
    out = new_run_dir(spark, "decode_responses")
    status.write.mode("overwrite").parquet(f"{out}/status")
    written = spark.read.parquet(f"{out}/status")
    written.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{out}/quarantine")
    return written


def response_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected responses counted by site, kind and reason."""
    status = response_status(responses_of(spark, folder))
    return (status.filter(~F.col("accepted")).groupBy("site", "kind", "reason")
            .agg(F.count("*").alias("responses")))


def catalog_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every dangling reference, and every product without an offer, across the catalog."""
    c = catalog_of(spark, folder)
    product_ids = c.product.select(F.col("id").alias("_k")).distinct()
    category_ids = c.category.select(F.col("id").alias("_k")).distinct()
    offer_ids = c.offer.select(F.col("id").alias("_k")).distinct()
    tag_ids = c.tag.select(F.col("id").alias("_k")).distinct()

    def missing(df: DataFrame, table: str, column: str, ids: DataFrame, problem: str,
                key: list[str]) -> DataFrame:
        rows = df.filter(F.col(column).isNotNull())
        dangling = rows.join(ids, rows[column] == ids["_k"], "left_anti")
        return dangling.select(F.lit(table).alias("table_name"),
                               F.concat_ws("|", *key).alias("row_key"),
                               F.lit(problem).alias("problem"))

    parts = [
        missing(c.offer, "catalog_offer", "product_id", product_ids, "missing_product", ["id"]),
        missing(c.product_image, "catalog_product_image", "product_id", product_ids,
                "missing_product", ["product_id", "url"]),
        missing(c.product_category, "catalog_product_category", "product_id", product_ids,
                "missing_product", ["product_id", "category_id"]),
        missing(c.product_category, "catalog_product_category", "category_id", category_ids,
                "missing_category", ["product_id", "category_id"]),
        missing(c.offer_tag, "catalog_offer_tag", "productinventory_id", offer_ids,
                "missing_offer", ["productinventory_id", "tag_id"]),
        missing(c.offer_tag, "catalog_offer_tag", "tag_id", tag_ids, "missing_tag",
                ["productinventory_id", "tag_id"]),
        missing(c.category, "catalog_category", "parent_id", category_ids, "missing_parent",
                ["id"]),
        missing(c.tag, "catalog_tag", "group_id", tag_ids, "missing_group", ["id"]),
    ]
    offered = c.offer.select(F.col("product_id").alias("_k")).distinct()
    parts.append(c.product.join(offered, c.product["id"] == offered["_k"], "left_anti")
                 .select(F.lit("catalog_product").alias("table_name"),
                         F.col("id").alias("row_key"), F.lit("no_offer").alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
