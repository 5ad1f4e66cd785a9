"""Plans for those who show the catalog: search documents, filter counts and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import apparel, market, prices, storefront
from shelfwise.plans.inputs import catalog_of, responses_of
from shelfwise.plans.jobs import LISTING_KEYS
from shelfwise.plans.products import sku_entries_of
from shelfwise.session import cut_lineage, new_run_dir
from shelfwise.sources.landed import usable


def _published(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table of their own in the shared folder, and read back from it."""
    out = f"{new_run_dir(spark, name)}/table"
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def catalog_search_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one nested document per active product for a shop front's search index."""
    return _published(spark, storefront.search_documents(spark, catalog_of(spark, folder)),
                      "catalog_search_export")


def category_tag_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Active products per category and tag: the filters that a shop front shows by a category."""
    return storefront.tag_facets(spark, catalog_of(spark, folder))


def offer_price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every offer's price history, both shops, from all landed responses.

    Prices are ordered by when they were fetched, so late responses fall into place.
    """
    responses = responses_of(spark, folder)
    listed = prices.listed_prices(market.listing_entries(
        usable(responses, "listing", LISTING_KEYS, dedupe=False)))
    # The entries are read twice: for their labels' slugs and for their prices.
    skus = prices.sku_prices(apparel.slugged_entries(cut_lineage(sku_entries_of(responses))))
    return _published(spark, prices.price_periods(listed.unionByName(skus)), "offer_price_history")
