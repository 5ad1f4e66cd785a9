"""Job runs over a folder of landed responses and stored tables.

Each run opens a fresh store in the shared folder (``spark.checkpoint.dir``) whose version 0 is
the folder's stored catalog, runs the job, commits one complete version and returns the job's
report read back from what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import freshness
from shelfwise.operators.changes import row_changes
from shelfwise.plans import jobs
from shelfwise.plans.inputs import responses_of
from shelfwise.session import new_run_dir


def _run(spark: SparkSession, folder: str, name: str, **params):
    store = jobs.open_store(spark, new_run_dir(spark, name), folder)
    return jobs.run_job(store, name, responses_of(spark, folder), **params)


def market_category_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace category tree upserted from genre documents; the resulting category table."""
    return _run(spark, folder, "market_category_tree").category


def apparel_category_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apparel taxonomy upserted into the category table; the resulting category table."""
    return _run(spark, folder, "apparel_category_tree").category


def market_listing_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """All listing pages applied to the catalog; the resulting offer table."""
    return _run(spark, folder, "market_listing_ingest").offer


def apparel_product_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apparel details and SKU documents applied to the catalog; the resulting offer table."""
    return _run(spark, folder, "apparel_product_ingest").offer


def tag_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Late tags inserted and waiting links released; the resulting tag table."""
    return _run(spark, folder, "tag_backfill").tag


def delist_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delisted products removed with everything that hangs on them; the remaining offers."""
    return _run(spark, folder, "delist_products").offer.select("id", "product_id")


def market_stale_sweep_job(spark: SparkSession, folder: str,
                           as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """Stale products with their recheck outcome, from the written sweep report."""
    version = _run(spark, folder, "market_stale_sweep", as_of=as_of)
    return spark.read.parquet(version.paths["report"])


def apparel_withdrawal_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active apparel products by whether the shop's index still lists them, from the written report.

    Withdrawn products are reported, not deleted.
    """
    return spark.read.parquet(_run(spark, folder, "apparel_withdrawal_sweep").paths["report"])


def category_retirement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored category's flag once those that the shops' trees no longer name are switched off."""
    return _run(spark, folder, "category_retirement").category.select("id", "deactivated")


def catalog_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that were repeated, orphaned or missing and are now repaired, by table and key."""
    return spark.read.parquet(_run(spark, folder, "catalog_repair").paths["report"])


def offer_change_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """What ingesting all landed responses changes in the stored offers, published as a table.

    A shop front that applies the rows to its copy of the offers has the new catalog.
    """
    run = new_run_dir(spark, "offer_change_feed")
    store = jobs.open_store(spark, f"{run}/catalog", folder)
    before, responses = store.latest(), responses_of(spark, folder)
    for name in ("market_listing_ingest", "apparel_product_ingest", "delist_products"):
        after = jobs.run_job(store, name, responses)
    feed = row_changes(before.offer, after.offer, "id", {"site_price": "old_price"})
    feed.write.parquet(f"{run}/feed")
    return spark.read.schema(feed.schema).parquet(f"{run}/feed")


def catalog_refresh_run(spark: SparkSession, folder: str,
                        as_of: dt.datetime = freshness.DEFAULT_AS_OF) -> DataFrame:
    """A full refresh in dependency order; one row per job with its version and table sizes.

    Every job reads the version its predecessor wrote, so each step starts from files and the
    plan never grows across steps.
    """
    store = jobs.open_store(spark, new_run_dir(spark, "catalog_refresh"), folder)
    responses = responses_of(spark, folder)
    rows = []
    for name in jobs.REFRESH_ORDER:
        params = {"as_of": as_of} if name == "market_stale_sweep" else {}
        version = jobs.run_job(store, name, responses, **params)
        rows.append((name, version.version, version.category.count(), version.product.count(),
                     version.offer.count(), version.tag.count()))
    return spark.createDataFrame(rows, "job string, version int, categories bigint, "
                                       "products bigint, offers bigint, tags bigint")
