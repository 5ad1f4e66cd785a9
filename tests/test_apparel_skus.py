"""SKU offers, option tags and links, slugs and id collisions against a plain-Python version.

The brute-force side parses every landed response with ``json`` and applies the rules row by row,
independently of the Spark plans.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict

import pytest

from shelfwise.plans import products

DETAIL_KEYS = ("name", "rating", "images", "breadcrumbs", "colors", "sizes")
SKU_KEYS = ("l2s", "stocks", "prices")


def expected_slug(label):
    """The slug rule, one character at a time."""
    slug = ""
    for char in unicodedata.normalize("NFKD", label):
        if char == "-" or char in " \t\n\v\f\r":
            slug += "" if slug.endswith("-") else "-"
        elif char.isascii() and (char.isalnum() or char == "_"):
            slug += char.lower()
    while slug[:1] in ("-", "_") and slug:
        slug = slug[1:]
    while slug[-1:] in ("-", "_") and slug:
        slug = slug[:-1]
    return slug


def _load(spark, folder):
    rows = spark.read.parquet(f"{folder}/responses.parquet").collect()
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[s] for s in sorted(seen)]


def _body(row):
    if not 200 <= row["status"] <= 299:
        return None
    try:
        doc = json.loads(row["body"])
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def brute_force_skus(rows, rejects=None):
    details = {}
    for r in rows:
        if r["site"] != "apparel" or r["kind"] != "detail":
            continue
        doc = _body(r)
        res = (doc or {}).get("result")
        if not isinstance(res, dict) or any(res.get(k) is None for k in DETAIL_KEYS):
            continue
        if (r["meta"] or {}).get("item_code") is None:
            continue
        details[r["seq"]] = (r["meta"]["item_code"], res)
    entries = []
    for r in rows:
        if r["site"] != "apparel" or r["kind"] != "sku":
            continue
        doc = _body(r)
        res = (doc or {}).get("result")
        if not isinstance(res, dict) or any(res.get(k) is None for k in SKU_KEYS):
            continue
        ds = (r["meta"] or {}).get("detail_seq")
        if ds is None or int(ds) not in details:
            continue
        item_code, det = details[int(ds)]
        colours, sizes = {}, {}
        for c in det["colors"]:
            colours[c.get("displayCode")] = c.get("name")
        for s in det["sizes"]:
            sizes[s.get("displayCode")] = s.get("name")
        for pos, l2 in enumerate(res["l2s"]):
            lid = l2.get("l2Id")
            cc = (l2.get("color") or {}).get("displayCode")
            sc = (l2.get("size") or {}).get("displayCode")
            reason = ("missing_stock" if lid not in res["stocks"] else
                      "missing_price" if lid not in res["prices"] else
                      "missing_colour" if colours.get(cc) is None else
                      "missing_size" if sizes.get(sc) is None else None)
            if reason is not None:
                if rejects is not None:
                    rejects.append((r["seq"], pos, lid, reason))
                continue
            entries.append(dict(seq=r["seq"], pos=pos, item_code=item_code, l2=lid, cc=cc, sc=sc,
                                colour=colours[cc], size=sizes[sc], stock=res["stocks"][lid],
                                price=res["prices"][lid], chip=(det["images"].get("chip") or {})))
    return details, entries


def offer_id(e):
    return f"apparel_{e['item_code']}-{expected_slug(e['colour'])}-{expected_slug(e['size'])}"


@pytest.fixture(scope="module")
def sku_data(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return folder, brute_force_skus(_load(spark, folder))


def test_sku_offers(spark, sku_data):
    folder, (_, entries) = sku_data
    best = {}
    for e in entries:
        key = offer_id(e)
        if key not in best or (e["seq"], -e["pos"]) > (best[key]["seq"], -best[key]["pos"]):
            best[key] = e
    expected = set()
    for key, e in best.items():
        chip = e["chip"].get(e["cc"]) or ""
        price = (e["price"].get("base") or {}).get("value")
        expected.add((key, f"apparel_{e['item_code']}", f"apparel_{e['item_code']}",
                      None if price is None else round(float(price), 2),
                      f"https://apparel.example/products/{e['item_code']}/",
                      f"Color: {e['colour']} Size: {e['size']}", e["stock"].get("quantity"),
                      e["stock"].get("statusLocalized"), chip))
    got = {(r["id"], r["product_id"], r["item_code"],
            None if r["site_price"] is None else round(float(r["site_price"]), 2),
            r["product_url"], r["name"], r["quantity"], r["status_code"], r["color_image"])
           for r in products.sku_offers(spark, folder).collect()}
    assert got == expected
    assert len(expected) > 0


def test_option_links(spark, sku_data):
    folder, (_, entries) = sku_data
    expected = set()
    for e in entries:
        expected.add((offer_id(e), "apparel_" + expected_slug(e["size"])))
        expected.add((offer_id(e), "apparel_" + expected_slug(e["colour"])))
    got = {tuple(r) for r in products.option_links(spark, folder).collect()}
    assert got == expected


def test_option_tags(spark, sku_data):
    folder, (_, entries) = sku_data
    first = {}
    for e in sorted(entries, key=lambda x: (x["seq"], x["pos"])):
        for label, group in ((e["colour"], "apparel_c1olors"), (e["size"], "apparel_s1izes")):
            first.setdefault("apparel_" + expected_slug(label), (label, group))
    expected = {("apparel_s1izes", "Sizes", None), ("apparel_c1olors", "Colors", None)}
    expected |= {(k, v[0], v[1]) for k, v in first.items()}
    got = {tuple(r) for r in products.option_tags(spark, folder).collect()}
    assert got == expected


def test_sku_id_collisions(spark, sku_data):
    folder, (_, entries) = sku_data
    combos = defaultdict(set)
    for e in entries:
        combos[offer_id(e)].add((e["cc"], e["sc"]))
    expected = {(k, len(v)) for k, v in combos.items() if len(v) > 1}
    got = {tuple(r) for r in products.sku_id_collisions(spark, folder).collect()}
    assert got == expected


def test_slug_dimension(spark, sku_data):
    folder, (details, _) = sku_data
    labels = {x.get("name") for _, det in details.values()
              for x in list(det["colors"]) + list(det["sizes"]) if x.get("name") is not None}
    slugs = {label: expected_slug(label) for label in labels}
    counts = defaultdict(int)
    for s in slugs.values():
        counts[s] += 1
    expected = {(label, s, counts[s] > 1) for label, s in slugs.items()}
    got = {tuple(r) for r in products.slug_dimension(spark, folder).collect()}
    assert got == expected


def test_sku_rejects(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        expected = []
        brute_force_skus(_load(spark, folder), expected)
        got = sorted(tuple(r) for r in products.sku_rejects(spark, folder).collect())
        assert got == sorted(expected)
