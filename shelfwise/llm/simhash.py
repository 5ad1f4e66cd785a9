"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Two documents are linked when their 64-bit fingerprints differ in at most ``radius`` bits. Each
hash table looks at the fingerprint through a mask. The masks are built so that whichever bits
differ, some mask leaves all of them out: every bit gets a label of ``radius + 1`` binary digits,
and the mask of a non-zero vector keeps the bits whose label has an odd product with it. The
labels of ``radius`` bits can't span all vectors, so some vector is orthogonal to all of them.
No linked pair is ever missed, which random hash tables can't promise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.components import connected_components
from shelfwise.llm.texts import map_texts, number_rows
from shelfwise.session import cut_lineage

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Larger buckets are split by finer masks before their members are compared.
MAX_BUCKET = 512

_LOW_BITS = np.uint64(0x0101010101010101)


def simhash(data: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint, as a signed 64-bit integer.

    A-Z are lower-cased and words are cut at spaces and the ASCII controls 9 to 13. A bit is set
    when over half the shingles' hashes have it, repeats included. Fewer words than a shingle
    count as one shingle; no words at all give 0.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words)) - 1
    pairs = zip(starts[:len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in pairs], np.uint64)
    # Byte lanes count eight bits at once; 255 hashes at a time can't overflow a lane.
    groups = np.arange(0, len(hashes), 255)
    fingerprint = 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, groups)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte, count in enumerate(counts.tolist()):
            if 2 * count > len(hashes):
                fingerprint |= 1 << (8 * byte + bit)
    return fingerprint - (fingerprint >> 63 << 64)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits``: for any ``radius`` of them, some mask keeps none of these."""
    vectors = range(1, 1 << (radius + 1))
    labels = {bit: 1 + i % len(vectors) for i, bit in enumerate(bits)}
    return [sum(1 << bit for bit, label in labels.items() if (label & vector).bit_count() % 2)
            for vector in vectors]


def _signed(mask: int) -> int:
    return mask - (mask >> 63 << 64)


def _link_bucket(radius: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each bucket, a link from every member to the smallest that it is connected to."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for members in batch["members"]:
            values = np.sort(np.asarray(members, np.int64))
            bits = values.view(np.uint64)
            near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
            low = np.arange(len(values))
            while True:
                lower = np.where(near, low[None, :], len(values)).min(axis=1)
                lower = lower[lower]
                if (lower == low).all():
                    break
                low = lower
            links += [(a, b) for a, b in zip(values.tolist(), values[low].tolist(), strict=True) if a != b]
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all unique ``fingerprint`` values within ``radius`` bits.

    Fingerprints that share a masked value form a bucket. Members are compared within buckets of
    up to ``MAX_BUCKET``. Larger ones are hashed again, by covering masks over the bits that their
    own mask left open, so none of their links is lost: after three rounds two to five bits are
    open, and a bucket can't hold more than 32 fingerprints. Each bucket gives at most one link per
    member, never all its pairs.
    """
    masks = {0: covering_masks(list(range(64)), radius)}
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = []
    while True:
        # At most 49 masks with seven finer ones each, written into the expression.
        finer = F.create_map(*[F.lit(value) if type(value) is int else F.array(*map(F.lit, value))
                               for mask, finer in masks.items()
                               for value in (_signed(mask), [_signed(m) for m in finer])])
        rows = (rows.select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
                .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        buckets = cut_lineage(rows.groupBy("mask", "value").agg(F.count("*").alias("size"))
                              .where("size > 1"))
        small = (rows.join(buckets.where(F.col("size") <= MAX_BUCKET), ["mask", "value"], "left_semi")
                 .groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("members")))
        found.append(small.select("members").mapInPandas(partial(_link_bucket, radius), "a long, b long"))
        large = buckets.where(F.col("size") > MAX_BUCKET)
        if large.isEmpty():
            break
        rows = cut_lineage(rows.join(large, ["mask", "value"], "left_semi").select("fingerprint", "mask"))
        masks = {mask | extra: [mask | extra | more for more in covering_masks(_open(mask | extra), radius)]
                 for mask, finer_masks in masks.items() for extra in finer_masks}
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def _open(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _worker(shingle_words: int) -> Callable[[bytes | None], tuple[int]]:
    return lambda data: (simhash(data, shingle_words),)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's own
    included. Equal fingerprints are grouped first, so copies are never compared with each other.
    Documents without words all have fingerprint 0 and so belong together. A ``doc_id`` may be of
    any type that can be ordered. Repeated rows each give a row; null ids are never smallest.
    """
    marked = cut_lineage(map_texts(docs, partial(_worker, shingle_words), "fingerprint long", binary=True))
    unique = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(unique, radius))
    rooted = unique.join(roots, unique["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     radius: int = RADIUS) -> DataFrame:
    """One row of each group of near-duplicates, with the columns of ``docs``.

    The row with the smallest ``doc_id`` stays, and one of them if it is repeated. Documents without
    an id come last. An empty table stays empty.
    """
    rows = number_rows(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    found = near_duplicates(rows.select(place.alias("doc_id"), "doc.text"), shingle_words, radius)
    first = found.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(first, "row", "left_semi").select("doc.*")
