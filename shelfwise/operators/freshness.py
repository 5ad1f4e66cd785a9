"""Freshness: which stored products are stale, how big the recheck backlog is, what is delisted.

A product is stale when it belongs to the site, is active, was last modified strictly before the
cutoff (``as_of`` minus 31 days, to the second) and has at least one link to an active category.
"Now" is always a parameter, so a sweep can be replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.hierarchy import is_active
from shelfwise.session import cut_lineage

STALE_AFTER = dt.timedelta(days=31)
PAGE_SIZE = 100
DEFAULT_AS_OF = dt.datetime(2026, 12, 31, 0, 0, 0)


def cutoff_of(as_of: dt.datetime, stale_after: dt.timedelta = STALE_AFTER) -> dt.datetime:
    return as_of.replace(microsecond=0) - stale_after


def _candidates(product: DataFrame, site: str, cutoff: dt.datetime) -> DataFrame:
    return (product.filter(F.col("id").startswith(f"{site}_")
                           & F.coalesce(F.col("is_active"), F.lit(False))
                           & (F.col("modified_at") < F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")))
            .select("id"))


def _active_links(product_category: DataFrame, category: DataFrame) -> DataFrame:
    active = category.filter(is_active()).select(F.col("id").alias("category_id"))
    return product_category.select("product_id", "category_id").join(
        active, "category_id", "left_semi")


def stale_products(product: DataFrame, product_category: DataFrame, category: DataFrame,
                   site: str = "market", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``(id)`` of each stale product, once however many active links it has."""
    links = _active_links(product_category, category).select(F.col("product_id").alias("id"))
    return _candidates(product, site, cutoff_of(as_of)).join(links, "id", "left_semi").distinct()


def stale_links(product: DataFrame, product_category: DataFrame, category: DataFrame,
                site: str = "market", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Link rows (repeats included) joining stale products to active categories."""
    candidates = _candidates(product, site, cutoff_of(as_of)).select(
        F.col("id").alias("product_id"))
    return _active_links(product_category, category).join(candidates, "product_id", "left_semi")


def stale_counts(product: DataFrame, product_category: DataFrame, category: DataFrame,
                 site: str = "market", as_of: dt.datetime = DEFAULT_AS_OF,
                 page_size: int = PAGE_SIZE) -> DataFrame:
    """One row: ``link_rows``, distinct ``products`` and ``pages`` of ``page_size``."""
    links = stale_links(product, product_category, category, site, as_of)
    return (links.agg(F.count("*").alias("link_rows"),
                      F.count_distinct("product_id").alias("products"))
            .select("link_rows", "products",
                    F.ceil(F.col("products") / F.lit(page_size)).cast("bigint").alias("pages")))


def approx_stale_counts(product: DataFrame, product_category: DataFrame, category: DataFrame,
                        site: str = "market", as_of: dt.datetime = DEFAULT_AS_OF,
                        rsd: float = 0.005) -> DataFrame:
    """One row: exact ``link_rows`` and a HyperLogLog estimate of distinct stale products."""
    links = stale_links(product, product_category, category, site, as_of)
    return links.agg(F.count("*").alias("link_rows"),
                     F.approx_count_distinct("product_id", rsd).cast("double")
                     .alias("products_estimate"))


def stale_page(stale: DataFrame, limit: int = PAGE_SIZE, offset: int = 0) -> DataFrame:
    """``(position, id)``: one page of stale ids in binary id order.

    The backlog is written in ranges of ids, and only the ranges that the page lies in are read and
    sorted, however deep it is.
    """
    ranged, sizes = _ranges(stale.select("id").distinct(), "id")
    start, wanted, before = 0, [], 0
    for row in sizes.orderBy("_part").collect():  # one row per range
        if start + row["_n"] <= offset:
            before = start + row["_n"]
        elif start < offset + limit:
            wanted.append(row["_part"])
        start += row["_n"]
    page = ranged.where(F.col("_part").isin(wanted)).orderBy("id").offset(offset - before).limit(limit)
    return page.select((F.row_number().over(Window.orderBy("id")) - 1 + offset)
                       .cast("int").alias("position"), "id")


def _ranges(df: DataFrame, column: str, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in ranges of ``column``, numbered by ``_part``, and ``_part, _n``: the rows of each.

    The ranged rows are written once, because ranges are drawn from a sample: computed twice, rows could
    change their range.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = cut_lineage(df.repartitionByRange(n, column).withColumn("_part", F.spark_partition_id()))
    return ranged, ranged.groupBy("_part").agg(F.count("*").alias("_n"))


def number_in_order(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Add ``position`` (0-based) in binary order of ``column``, without a single-task sort.

    Rows are range-partitioned on ``column``; each range is numbered locally and shifted by the
    row counts of the ranges before it (one small row per range).
    """
    ranged, sizes = _ranges(df, column, partitions)
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")
                                                     .rowsBetween(Window.unboundedPreceding, -1)))
                          .alias("_start"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return (ranged.withColumn("_local", local)
            .join(F.broadcast(starts), "_part")
            .withColumn("position", (F.coalesce("_start", F.lit(0)) + F.col("_local"))
                        .cast("bigint"))
            .drop("_part", "_local", "_start"))


def latest_recheck(rechecks: DataFrame) -> DataFrame:
    """Per ``product_id`` (from meta), the highest-seq response among those given.

    Columns: ``product_id, seq, status, is_object, items_state`` where ``items_state`` is
    ``delisted`` (empty ``Items``), ``listed`` (non-empty) or null (absent, null, not an array).
    """
    items = F.col("doc.Items")
    state = (F.when(items.isNull(), F.lit(None).cast("string"))
             .when(F.size(items) == 0, F.lit("delisted")).otherwise(F.lit("listed")))
    rows = rechecks.select(F.col("meta").getItem("product_id").alias("product_id"), "seq",
                           "status", "is_object",
                           state.alias("items_state"))
    last = F.max_by(F.struct("seq", "status", "is_object", "items_state"), "seq")
    return (rows.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(last.alias("r")).select("product_id", "r.*"))


def delisted(latest: DataFrame) -> DataFrame:
    """``(product_id)`` whose chosen response is a 2xx JSON object with an empty ``Items``."""
    return (latest.filter(F.col("status").between(200, 299) & F.col("is_object")
                          & (F.col("items_state") == "delisted"))
            .select("product_id"))
