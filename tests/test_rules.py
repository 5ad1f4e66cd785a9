"""Hand-built cases for the catalog rules: ordering, trees, grouping, paging, deletes, slugs.

All shop payloads, ids and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.keys import native_id, site_of
from shelfwise.functions.slugs import slug_column
from shelfwise.operators import freshness, hierarchy, market, merge, variants, worklists
from shelfwise.schemas import CATEGORY, PRODUCT, RESPONSES_DDL
from shelfwise.sources.landed import decode_responses, response_status, usable

T0 = dt.datetime(2026, 12, 20, 0, 0, 0)


def responses(spark, rows):
    """rows: (seq, site, kind, status, meta, body-object-or-text)."""
    data = [(seq, site, kind, T0 + dt.timedelta(minutes=seq), status, meta,
             body if isinstance(body, str) else json.dumps(body))
            for seq, site, kind, status, meta, body in rows]
    return spark.createDataFrame(data, RESPONSES_DDL)


def categories(spark, rows):
    return spark.createDataFrame(rows, CATEGORY.schema)


# --- ordering and merges -------------------------------------------------------------------

def test_upsert_order_rules(spark):
    rows = spark.createDataFrame([("k", 1, 0, "a"), ("k", 1, 1, "b"), ("k", 2, 0, "c"),
                                  ("k", 2, 1, "d")], "id string, seq long, pos int, v string")
    latest = merge.latest_values(rows, ["id"], ["v"]).collect()
    assert [r["v"] for r in latest] == ["c"]
    first = merge.keep_first(rows, ["id"], ["seq", "pos"]).collect()
    assert [r["v"] for r in first] == ["a"]


def test_null_never_overwrites_and_new_rows_get_defaults(spark):
    stored = categories(spark, [("r", "Root", None, 1, True), ("a", "A", "r", 2, False)])
    incoming = spark.createDataFrame([("a", None, None, None), ("n", "New", "a", 3)],
                                     "id string, name string, parent_id string, level int")
    out = {r["id"]: r for r in merge.upsert_rows(
        stored, incoming, CATEGORY, defaults={"deactivated": F.lit(False)}).collect()}
    assert out["a"]["parent_id"] == "r" and out["a"]["name"] == "A"
    assert out["r"]["deactivated"] is True
    assert out["n"]["deactivated"] is False and out["n"]["level"] == 3


def test_apostrophe_key_upserted_twice_is_one_row(spark):
    stored = categories(spark, [])
    incoming = spark.createDataFrame([("it's", "x", None, 1)],
                                     "id string, name string, parent_id string, level int")
    once = merge.upsert_rows(stored, incoming, CATEGORY)
    twice = merge.upsert_rows(once, incoming, CATEGORY)
    assert twice.count() == 1


def test_prune_images_keeps_untouched_products(spark):
    stored = spark.createDataFrame([("p", "a"), ("p", "b"), ("q", "c")], "product_id string, url string")
    fresh = spark.createDataFrame([("p", "b"), ("p", "d")], "product_id string, url string")
    got = sorted(tuple(r) for r in merge.prune_images(stored, fresh).collect())
    assert got == [("p", "b"), ("p", "d"), ("q", "c")]


def test_substitute_keys_counts_matches(spark):
    rows = spark.createDataFrame([(1, "zero"), (2, "one"), (3, "two"), (4, None)],
                                 "seq long, code string")
    lookup = spark.createDataFrame([("o1", "one"), ("o2", "two"), ("o3", "two")],
                                   "id string, code string")
    got = {r["seq"]: (r["substituted"], r["reason"]) for r in
           merge.substitute_keys(rows, "code", lookup, "code").collect()}
    assert got == {1: (None, "no_match"), 2: ("o1", None), 3: (None, "many_matches"),
                   4: (None, "no_match")}


def test_conform_batch_rejects_unequal_lengths(spark):
    from shelfwise.schemas import OFFER
    batches = spark.createDataFrame([(1, ["a", "b"], ["x", "y"]), (2, ["c", "d"], ["z"])],
                                    "seq long, id array<string>, name array<string>")
    rows, rejects = merge.conform_batch(batches, OFFER)
    assert rows.columns == ["seq", "pos", "id", "name"]
    assert sorted(r["id"] for r in rows.collect()) == ["a", "b"]
    assert [tuple(r) for r in rejects.collect()] == [(2, "unequal_lengths")]


# --- category trees -------------------------------------------------------------------------

def test_leaves_and_scope_all(spark):
    cat = categories(spark, [("R", "R", None, 1, False), ("A", "A", "R", 2, False),
                             ("B", "B", "A", 3, False), ("C", "C", "R", 2, True),
                             ("E", "E", "C", 3, False)])
    leaves = {tuple(r) for r in hierarchy.leaf_categories(spark, cat).collect()}
    assert leaves == {("R", "B")}
    every = {r["category_id"] for r in
             hierarchy.target_categories(spark, cat, scope="all").collect()}
    assert every == {"A", "B", "C", "E"}


def test_ancestors_stop_at_cycles_and_dangling_parents(spark):
    cat = categories(spark, [("R", "R", None, 1, False), ("A", "A", "R", 2, False),
                             ("B", "B", "A", 3, False), ("X", "X", "Y", 2, False),
                             ("Y", "Y", "X", 2, False), ("D", "D", "gone", 2, False)])
    walk = {}
    for r in hierarchy.category_ancestors(spark, cat).collect():
        walk.setdefault(r["category_id"], {})[r["depth"]] = r["ancestor_id"]
    assert walk["B"] == {0: "B", 1: "A", 2: "R"}
    assert walk["X"] == {0: "X", 1: "Y"}
    assert walk["D"] == {0: "D", 1: "gone"}
    cycles = {tuple(r) for r in hierarchy.category_cycles(spark, cat).collect()}
    assert cycles == {("X", 2), ("Y", 2)}


# --- variant grouping -----------------------------------------------------------------------

def _listing(seq, items, category="market_30"):
    return (seq, "market", "listing", 200, {"category_id": category, "page_num": "1"},
            {"pageCount": 1, "Items": items})


def test_group_keys_never_concatenate(spark):
    items = [{"itemCode": "1", "shopCode": "ab", "catchcopy": "c"},
             {"itemCode": "2", "shopCode": "a", "catchcopy": "bc"},
             {"itemCode": "3", "shopCode": "s", "catchcopy": ""},
             {"itemCode": "4", "shopCode": "s", "catchcopy": ""},
             {"itemCode": "5", "shopCode": "s", "catchcopy": None},
             {"itemCode": "6", "shopCode": "s"}]
    entries = market.listing_entries(usable(responses(spark, [_listing(1, items)]), "listing"))
    out = variants.group_variants(entries, None, None)
    assert out.select("product_id").distinct().count() == 5


def test_stored_match_wins_with_smallest_id(spark):
    items = [{"itemCode": "new", "shopCode": "s", "catchcopy": "cc"}]
    entries = market.listing_entries(usable(responses(spark, [_listing(1, items)]), "listing"))
    product = spark.createDataFrame(
        [("market_p2", "s", "cc"), ("market_p1", "s", "cc"), ("market_p0", "s", "cc")],
        "id string, shop_code string, catch_copy string")
    links = spark.createDataFrame([("market_p2", "market_30"), ("market_p1", "market_30"),
                                   ("market_p0", "market_99")],
                                  "product_id string, category_id string")
    out = variants.group_variants(entries, product, links).collect()
    assert [(r["product_id"], r["is_founder"]) for r in out] == [("market_p1", False)]


def test_first_listing_founds_and_repeats_in_a_page_are_dropped(spark):
    items = [{"itemCode": "s1:b", "shopCode": "s1", "catchcopy": "Daily", "itemPrice": 1200},
             {"itemCode": "s1:a", "shopCode": "s1", "catchcopy": "Daily", "itemPrice": 1300},
             {"itemCode": "s1:b", "shopCode": "s1", "catchcopy": "Daily", "itemPrice": 999}]
    entries = market.listing_entries(usable(responses(spark, [_listing(1, items)]), "listing"))
    assert entries.count() == 2
    got = {r["id"]: (r["product_id"], r["is_founder"]) for r in
           variants.group_variants(entries, None, None).collect()}
    assert got == {"market_s1:b": ("market_s1:b", True), "market_s1:a": ("market_s1:b", False)}


# --- freshness, paging, work lists ------------------------------------------------------------

def test_stale_rules(spark):
    cutoff = freshness.cutoff_of(freshness.DEFAULT_AS_OF)
    product = spark.createDataFrame(
        [("market_old", True, cutoff - dt.timedelta(seconds=1)),
         ("market_edge", True, cutoff), ("market_nolink", True, dt.datetime(2026, 1, 1)),
         ("market_nullcat", True, dt.datetime(2026, 1, 1)),
         ("market_inactive", False, dt.datetime(2026, 1, 1)),
         ("apparel_old", True, dt.datetime(2026, 1, 1))],
        "id string, is_active boolean, modified_at timestamp_ntz")
    cat = categories(spark, [("c1", "c1", None, 1, False), ("c2", "c2", None, 1, True),
                             ("c3", "c3", None, 1, None)])
    links = spark.createDataFrame(
        [("market_old", "c1"), ("market_old", "c1"), ("market_old", "c2"),
         ("market_edge", "c1"), ("market_nullcat", "c3"), ("market_inactive", "c1"),
         ("apparel_old", "c1")], "product_id string, category_id string")
    stale = [r["id"] for r in freshness.stale_products(product, links, cat).collect()]
    assert stale == ["market_old"]
    counts = freshness.stale_counts(product, links, cat).first()
    assert (counts["link_rows"], counts["products"], counts["pages"]) == (2, 1, 1)


def test_positions_are_global_in_id_order(spark):
    ids = spark.createDataFrame([(f"market_{i:04d}",) for i in range(250)], "id string")
    numbered = freshness.number_in_order(ids.repartition(7), "id", partitions=5)
    got = sorted((r["position"], r["id"]) for r in numbered.collect())
    assert got == [(i, f"market_{i:04d}") for i in range(250)]
    page = freshness.stale_page(ids, limit=100, offset=200).collect()
    assert [r["position"] for r in page] == list(range(200, 250))


def test_numbered_pages_bounds(spark):
    targets = spark.createDataFrame([("a",), ("b",), ("c",)], "category_id string")
    rows = responses(spark, [
        (1, "market", "listing", 200, {"category_id": "a", "page_num": "1"},
         {"pageCount": 3, "Items": []}),
        (2, "market", "listing", 200, {"category_id": "b", "page_num": "1"},
         {"pageCount": 0, "Items": []})])
    listings = usable(rows, "listing", ("Items", "pageCount"))

    def pages(cap):
        out = {}
        for r in worklists.numbered_pages(targets, listings, cap).collect():
            out.setdefault(r["category_id"], []).append(r["page"])
        return {k: sorted(v) for k, v in out.items()}

    assert pages(1) == {"a": [1], "b": [1], "c": [1]}
    assert pages(5) == {"a": [1, 2, 3], "b": [1], "c": [1]}


@pytest.mark.parametrize("total,offsets", [(0, [0]), (36, [0]), (37, [0, 36]),
                                           (100, [0, 36, 72])])
def test_offset_pages(spark, total, offsets):
    targets = spark.createDataFrame([("c",)], "category_id string")
    rows = responses(spark, [(1, "apparel", "index", 200, {"category_id": "c"},
                              {"result": {"items": [], "pagination": {"total": total,
                                                                      "offset": 0}}})])
    indexes = usable(rows, "index", ("result.items", "result.pagination"))
    got = sorted(r["offset"] for r in worklists.offset_pages(targets, indexes).collect())
    assert got == offsets


def test_delisting_needs_an_empty_items_array(spark):
    rows = responses(spark, [
        (1, "market", "recheck", 200, {"product_id": "market_a"}, {"Items": []}),
        (2, "market", "recheck", 200, {"product_id": "market_b"}, {"Items": [{"itemCode": "b"}]}),
        (3, "market", "recheck", 200, {"product_id": "market_c"}, {"error": "x"}),
        (4, "market", "recheck", 429, {"product_id": "market_d"}, {"Items": []}),
        (5, "market", "recheck", 200, {"product_id": "market_e"}, '{"Items": ['),
    ])
    decoded = decode_responses(rows, "recheck", required=())
    got = [r["product_id"] for r in freshness.delisted(freshness.latest_recheck(decoded)).collect()]
    assert got == ["market_a"]
    reasons = {r["seq"]: r["reason"] for r in response_status(rows).collect()}
    assert reasons == {1: None, 2: None, 3: "missing_key", 4: "bad_status", 5: "bad_json"}


# --- keys and slugs ---------------------------------------------------------------------------

def test_native_ids_keep_later_underscores(spark):
    df = spark.createDataFrame([("market_my_shop:a_1",), (None,)], "id string")
    got = [tuple(r) for r in df.select(site_of("id"), native_id("id"),
                                      native_id("id", "market")).collect()]
    assert got == [("market", "my_shop:a_1", "my_shop:a_1"), (None, None, None)]


SLUGS = [(" _Navy -- Blue_ ", "navy-blue"), ("ＸＬ", "xl"), ("黒", ""), ("M/L", "ml"),
         ("OFF WHITE", "off-white"), ("Café", "cafe"), ("DARK-GRAY", "dark-gray"),
         ("DARK GRAY", "dark-gray"), ("a\tb", "a-b"), ("__x__", "x")]


def test_slug_column(spark):
    labels = spark.createDataFrame([(label,) for label, _ in SLUGS] + [(None,)], "label string")
    got = {r["label"]: r["slug"] for r in slug_column(labels).collect()}
    assert got == {**dict(SLUGS), None: None}
