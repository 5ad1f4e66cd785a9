"""SimHash groups and vector search against comparisons of everything with everything."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm import neighbours, simhash


def _fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    hashes = [xxh64_intdigest(" ".join(found[i:i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates(docs, no_docs, texts):
    expected = {i: _fingerprint(text) for i, text in texts.items()}
    roots = _components(expected, 2)
    got = {r["doc_id"]: (r["fingerprint"] % 2 ** 64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (expected[i], roots[i]) for i in texts}
    kept = simhash.keep_one_of_each(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(roots.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(no_docs).count() == 0


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(list(range(64)), 2)
    assert all(any(not mask >> a & 1 and not mask >> b & 1 for mask in masks) for a in range(64) for b in range(64))


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Fingerprints that share most bits fill the first buckets, which are then split."""
    monkeypatch.setattr(simhash, "MAX_BUCKET", 4)
    dice = np.random.default_rng(5)
    values = sorted({int(sum(1 << int(bit) for bit in dice.choice(14, 5, replace=False))) for _ in range(60)})
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(table, 2).collect()]
    assert all((a ^ b).bit_count() <= 14 for a, b in links)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _components({v: v for v in values}, 2)
    assert {v: roots.get(v, v) for v in values} == expected


@pytest.mark.parametrize("count", [0, 5, 400])
def test_nearest_neighbours(spark, count):
    dice = np.random.default_rng(2)
    vectors = {i: dice.normal(size=8) + 4 * (i % 5) for i in range(count)}
    for i in range(60, 200 if count > 200 else 0):
        vectors[i] = vectors[40]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1020, [1.0])][:5 * (count > 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10, recall=1.0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    hits = total = 0
    for query in range(0, count, 20):
        exact = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:10]
        hits += len(set(exact) & set(found[query]))
        total += len(exact)
        assert found[query] == sorted(found[query]) and len(found[query]) == len(exact)
    assert len(found) == len(range(0, count, 20)) and hits >= 0.9 * total


@pytest.mark.parametrize("copies", [2, 12])
def test_repeated_rows_count_once(spark, copies):
    dice = np.random.default_rng(6)
    rows = [(i, dice.normal(size=4).tolist()) for i in range(40)]
    table = spark.createDataFrame(rows + rows[:1] * (copies - 1), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 0, 10, recall=1.0).orderBy("rank").collect()
    exact = sorted((float(np.sqrt(((np.array(v) - rows[0][1]) ** 2).sum())), i) for i, v in rows[1:])[:10]
    assert [(r["rank"], r["score"], r["vec_id"]) for r in found] == [(k, *pair) for k, pair in enumerate(exact, 1)]


def test_small_leaves_give_all_neighbours(spark):
    """Three vectors far from all others share a leaf, and few visits are needed for the recall."""
    dice = np.random.default_rng(4)
    rows = [(i, (dice.normal(size=4) + 1000 * (i < 3)).tolist()) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") < 3, 10, recall=0.05)
    assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == {0: 10, 1: 10, 2: 10}
