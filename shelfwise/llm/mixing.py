"""Mixing sources to target weights by balanced sampling with the cube method.

Each document of a source should be taken the same number of times: the source's target size
divided by its size. The whole part is plain repetition. The fraction is the document's chance to
be taken once more. Drawing each document by itself would make the totals swing, so the chances are
moved together instead, always in a direction that keeps both the expected number of words and the
expected number of documents, until they are 0 or 1. With two totals, three undecided documents
always leave such a direction, so at most two stay undecided in each part of a source. Those are
gathered and moved on in the same way, and the last two per source are settled by rounding.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.texts import map_texts, number_rows
from shelfwise.session import cut_lineage

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
#: Documents that are decided together; what is left of so many parts is decided together next.
PART_ROWS = 2_000
#: Rows among which equal ones are numbered by one task.
BLOCK_ROWS = 100_000
_EPSILON = 1e-9


def _count_words() -> Callable[[bytes | None], tuple[int]]:
    return lambda data: (len(data.split()) if data else 0,)


def document_sizes(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """``doc_id, source, digest, size``: a hash of the text, and its number of words.

    Words are cut at spaces and the ASCII controls 9 to 13; a null text has none.
    """
    rows = docs.select(*keep, "text", F.xxhash64("text").alias("digest"))
    return map_texts(rows, _count_words, "size long", binary=True, keep=(*keep, "digest"))


def _number_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``number``: 0, 1, 2, ... among those with the same id, source and text.

    ``place`` is different for each row. Equal rows are numbered block by block, as one task may
    not hold them all, and each block goes on from the ones before it.
    """
    rows = rows.withColumn("block", F.expr(f"place div {BLOCK_ROWS}")).withColumn(
        "key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "source", "digest"))
    here = Window.partitionBy("key", "block").orderBy("place")
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("key", "block").count()
              .select("key", "block", F.sum("count").over(earlier).alias("before")).where("before > 0"))
    return (rows.withColumn("number", F.row_number().over(here) - 1).join(before, ["key", "block"], "left")
            .withColumn("number", F.col("number") + F.coalesce("before", F.lit(0)))
            .drop("key", "block", "before", "place"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, documents, target`` for every source.

    Sources in code-point order (null last) take the weights in turn and share ``total_share`` of
    all words by them. No target exceeds ``most_copies`` times its source's size; what a source
    can't use is shared among the others by weight. The shares are found in one pass: sources are
    lined up by how soon they fill, and the level at which the words are used up follows from
    running totals. There is one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(most_copies)
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    levels = (sources.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("words", F.sum("source_size").over(everything) * total_share)
              .withColumn("full", F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(filled), F.lit(0)))
              .withColumn("level", (F.col("words") - F.col("full")) / F.col("open")))
    # The first source that stays below its cap sets the level for all after it.
    below = F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))
    common = F.min(F.struct(F.when(below.isNull(), 1).otherwise(0), F.col("cap") / F.col("weight"), below.alias("level")))
    return levels.withColumn("common", common.over(everything)["level"]).select(
        "source", "source_size", "documents",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target"))


def balance(chances: np.ndarray, sizes: np.ndarray, dice: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum by size; at most two stay between.

    Three undecided documents at a time are moved along the direction that is orthogonal to both
    totals, one way or the other, so that each chance stays right on average.
    """
    chances = chances.astype(float)
    moving: list[int] = []
    for i in np.flatnonzero((chances > _EPSILON) & (chances < 1 - _EPSILON)).tolist():
        moving.append(i)
        if len(moving) < 3:
            continue
        a, b, c = (float(sizes[j]) for j in moving)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        scale = max(map(abs, way))
        way = [step / scale for step in way]
        now = [float(chances[j]) for j in moving]
        up = min((1 - x) / s if s > 0 else -x / s for x, s in zip(now, way, strict=True) if s)
        down = min(x / s if s > 0 else (x - 1) / s for x, s in zip(now, way, strict=True) if s)
        move = up if dice.random() * (up + down) < down else -down
        for j, x, s in zip(moving, now, way, strict=True):
            chances[j] = x + move * s
        moving = [j for j in moving if _EPSILON < chances[j] < 1 - _EPSILON]
    return chances


def _settled(chances: np.ndarray) -> np.ndarray:
    return (chances <= _EPSILON) | (chances >= 1 - _EPSILON)


def _in_order(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("order", "ascending"), ("size", "ascending")])


def _with_chances(rows: pa.Table, chances: np.ndarray) -> pa.Table:
    return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances))


def _decide(seed: int) -> Callable[[pa.Table], pa.Table]:
    def decide(rows: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        dice = np.random.default_rng([seed, len(rows), rows["order"][0].as_py() & 0xFFFFFFFF])
        chances = balance(rows["chance"].to_numpy(), rows["size"].to_numpy().astype(float), dice)
        return _with_chances(rows, np.where(_settled(chances), np.round(chances), chances))
    return decide


def _land(rows: pa.Table) -> pa.Table:
    """Settle the last undecided documents of a source so that its words stay as expected.

    They are rounded the way that comes nearest. Then decided documents that could have gone either
    way change sides, one at a time, as long as that brings the words nearer.
    """
    rows = _in_order(rows)
    chances, sizes = rows["chance"].to_numpy().copy(), rows["size"].to_numpy().astype(float)
    last = np.flatnonzero(~_settled(chances))
    choices = np.array([[number >> bit & 1 for bit in range(len(last))] for number in range(1 << len(last))])
    errors = (choices - chances[last]) @ sizes[last] if len(last) else np.zeros(1)
    best = int(np.abs(errors).argmin())
    chances[last], error = choices[best], errors[best]
    free = rows["rate"].to_numpy() - rows["whole"].to_numpy() > _EPSILON
    for _ in range(50):
        changed = np.abs(error + np.where(chances > 0.5, -sizes, sizes))
        changed[~free] = np.inf
        at = int(changed.argmin())
        if changed[at] >= abs(error):
            break
        error += -sizes[at] if chances[at] > 0.5 else sizes[at]
        chances[at] = 1 - chances[at]
    return _with_chances(rows, chances)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """How often to take each document so that the sources meet their target sizes.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per row of ``docs``. The
    draw depends on the documents and ``seed`` only, never on how Spark has partitioned them. A
    source is cut into parts of about ``PART_ROWS`` documents by a hash of the id, the text and a
    number that tells repeated rows apart, so one source, or one id, may hold a third of all rows. Each part leaves at most two documents undecided, and the parts'
    leftovers are decided together in turn. Documents without words are taken as often as the
    others; they add nothing to a size.
    """
    return _copies(document_sizes(docs), weights, total_share, most_copies, seed)


def _copies(sizes: DataFrame, weights: tuple[int, ...], total_share: float, most_copies: int,
            seed: int) -> DataFrame:
    """:func:`mix_sources` for :func:`document_sizes`; further columns are handed through."""
    further = sizes.drop("doc_id", "source", "digest", "size").columns
    sizes = cut_lineage(sizes.withColumn("place", F.monotonically_increasing_id()))
    targets = cut_lineage(source_targets(sizes, weights, total_share, most_copies))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "digest", "number")
    part = F.pmod(order, F.ceil(F.col("documents") / PART_ROWS))
    rows = (_number_repeats(sizes).join(targets.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", *further, "source_size", "target",
                    F.floor(rate + _EPSILON).alias("whole"), rate.alias("rate"),
                    order.alias("order"), part.alias("part"))
            .withColumn("chance", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))))
    schema = rows.schema
    open_now = (F.col("chance") > 0) & (F.col("chance") < 1)
    parts = (targets.agg(F.max("documents")).first()[0] or 0) / PART_ROWS
    rows = cut_lineage(rows.groupBy("source", "part").applyInArrow(_decide(seed), schema))
    # One part of each source stays at hand for the landing.
    spare, decided = rows.where(~open_now & (F.col("part") == 0)), rows.where(~open_now & (F.col("part") > 0))
    while parts > 1:
        parts /= PART_ROWS
        rows = rows.where(open_now).withColumn("part", F.floor(F.col("part") / PART_ROWS))
        rows = cut_lineage(rows.groupBy("source", "part").applyInArrow(_decide(seed), schema))
        decided = decided.union(rows.where(~open_now))
    landed = rows.where(open_now).union(spare).groupBy("source").applyInArrow(_land, schema)
    return decided.union(landed).select(
        "doc_id", "source", "size", *further, "source_size", "target",
        (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
             most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the columns of ``docs``.

    Every row counts for itself, repeated ones and those without an id included.
    """
    rows = number_rows(docs)
    sizes = document_sizes(rows.select("row", "doc.doc_id", "doc.source", "doc.text"),
                           keep=("doc_id", "source", "row"))
    taken = _copies(sizes, weights, total_share, most_copies, seed).where("copies > 0").select("row", "copies")
    return rows.join(taken, "row").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
