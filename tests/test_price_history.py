"""Price history of both shops against a plain-Python version that replays all observations."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import groupby

import pytest

from shelfwise.operators.prices import price_periods
from shelfwise.plans import storefront
from tests.test_apparel_skus import _body, _load, brute_force_skus, offer_id


def _periods(observations):
    """``observations``: (id, fetched_at, seq, price) without null prices."""
    latest = {(i, at): price for i, at, _, price in sorted(observations, key=lambda o: o[:3])}
    rows = []
    for offer, seen in groupby(sorted(latest.items()), key=lambda entry: entry[0][0]):
        runs = [(price, [at for (_, at), _ in run]) for price, run in groupby(seen, key=lambda e: e[1])]
        ends = [times[0] for _, times in runs[1:]] + [None]
        rows += [(offer, times[0], end, price, len(times)) for (price, times), end in zip(runs, ends, strict=True)]
    return sorted(rows, key=lambda row: row[:2])


def _price(value):
    return Decimal(str(value)).quantize(Decimal("0.01"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_of_landed_responses(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = _load(spark, folder)
    fetched = {r["seq"]: r["fetched_at"] for r in rows}
    observations, counted = [], set()
    for e in brute_force_skus(rows)[1]:
        value = (e["price"].get("base") or {}).get("value")
        if (e["seq"], offer_id(e)) not in counted and value is not None:
            observations.append((offer_id(e), fetched[e["seq"]], e["seq"], _price(value)))
        counted.add((e["seq"], offer_id(e)))
    for r in rows:
        doc = _body(r) if (r["site"], r["kind"]) == ("market", "listing") else None
        if not doc or doc.get("Items") is None or doc.get("pageCount") is None or "category_id" not in r["meta"]:
            continue
        first = {}
        for item in doc["Items"]:
            first.setdefault(item.get("itemCode"), item.get("itemPrice"))
        observations += [(f"market_{code}", r["fetched_at"], r["seq"], _price(price))
                         for code, price in first.items() if code is not None and price is not None]
    got = sorted(map(tuple, storefront.offer_price_history_job(spark, folder).collect()), key=lambda row: row[:2])
    assert got == _periods(observations) and got


def test_late_repeated_and_returning_prices(spark):
    def day(number):
        return dt.datetime(2026, 12, number)

    rows = [("a", 1, day(1), 5), ("a", 2, day(3), 5), ("a", 9, day(2), 7),  # the last one arrives late
            ("a", 3, day(4), 6), ("a", 4, day(4), 5), ("a", 4, day(4), 5),  # one moment, and a copy
            ("b", 5, day(1), None), (None, 6, day(1), 5)]
    table = spark.createDataFrame(rows, "id string, seq long, fetched_at timestamp_ntz, price int")
    assert sorted(map(tuple, price_periods(table).collect())) == [
        ("a", day(1), day(2), 5, 1), ("a", day(2), day(3), 7, 1), ("a", day(3), None, 5, 2)]
