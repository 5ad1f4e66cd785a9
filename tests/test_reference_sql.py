"""Every query that has reference SQL returns the same multiset of rows on Spark and DuckDB."""

from __future__ import annotations

import pytest

from shelfwise.plans import catalog, listings, maintenance, products, runs, storefront
from tests.oracle import diff, normalise, reference_sql, run_duckdb

PLANS = {
    "stale_products": catalog.stale_products, "stale_counts": catalog.stale_counts,
    "stale_page": catalog.stale_page, "recheck_requests": catalog.recheck_requests,
    "active_roots": catalog.active_roots, "category_ancestors": catalog.category_ancestors,
    "leaf_categories": catalog.leaf_categories, "target_categories": catalog.target_categories,
    "category_cycles": catalog.category_cycles,
    "category_subtree_counts": catalog.category_subtree_counts,
    "namespace_keys": catalog.namespace_keys, "scan_catalog": catalog.scan_catalog,
    "catalog_integrity_check": catalog.catalog_integrity_check,
    "decode_responses": catalog.decode_responses,
    "response_reject_summary": catalog.response_reject_summary,
    "delisted_products": catalog.delisted_products,
    "genre_frontier": catalog.genre_frontier, "numbered_pages": catalog.numbered_pages,
    "offset_pages": catalog.offset_pages, "product_requests": catalog.product_requests,
    "next_fetch_worklist": catalog.next_fetch_worklist,
    "delete_by_key": maintenance.delete_by_key, "substitute_keys": maintenance.substitute_keys,
    "keep_first": listings.keep_first, "group_variants": listings.group_variants,
    "variant_group_sizes": listings.variant_group_sizes,
    "listing_products": listings.listing_products, "listing_offers": listings.listing_offers,
    "listing_images": listings.listing_images, "ancestor_links": listings.ancestor_links,
    "match_stored_product": listings.match_stored_product,
    "category_price_summary": maintenance.category_price_summary,
    "classify_changes": maintenance.classify_changes, "update_rows": maintenance.update_rows,
    "offer_price_changes": maintenance.offer_price_changes,
    "known_tag_links": listings.known_tag_links, "unknown_tag_links": listings.unknown_tag_links,
    "tag_groups": listings.tag_groups, "insert_missing": maintenance.insert_missing,
    "append_rows": maintenance.append_rows,
    "resolve_pending_links": listings.resolve_pending_links,
    "genre_categories": listings.genre_categories,
    "taxonomy_categories": products.taxonomy_categories,
    "detail_products": products.detail_products, "detail_images": products.detail_images,
    "breadcrumb_links": products.breadcrumb_links,
    "breadcrumb_categories": products.breadcrumb_categories,
    "detail_tags": products.detail_tags, "prune_images": maintenance.prune_images,
    "sku_rejects": products.sku_rejects,
    "upsert_rows": maintenance.upsert_rows,
    "market_category_tree_job": runs.market_category_tree_job,
    "apparel_category_tree_job": runs.apparel_category_tree_job,
    "tag_backfill_job": runs.tag_backfill_job,
    "delist_products_job": runs.delist_products_job,
    "market_stale_sweep_job": runs.market_stale_sweep_job,
    "catalog_search_export_job": storefront.catalog_search_export_job,
    "category_tag_facets": storefront.category_tag_facets,
    "market_listing_ingest_job": runs.market_listing_ingest_job,
    "apparel_withdrawal_sweep_job": runs.apparel_withdrawal_sweep_job,
    "category_retirement_job": runs.category_retirement_job,
    "catalog_repair_job": runs.catalog_repair_job,
}

CASES = [name for name in PLANS if reference_sql(name) is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    cols, expected = run_duckdb(reference_sql(name), folder)
    df = PLANS[name](spark, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    assert normalise(got) == normalise(expected), diff(got, expected)
