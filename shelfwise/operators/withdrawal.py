"""Apparel products that the shop's category index no longer lists.

The index of a category comes in pages. Only a complete crawl, from the first page to the last, proves that a
product is gone; a page that failed leaves its category's products unchecked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import namespaced
from shelfwise.operators.apparel import SITE
from shelfwise.operators.worklists import INDEX_PAGE_SIZE


def index_pages(indexes: DataFrame) -> DataFrame:
    """``(category_id, seq, usable, position, total, ids)`` of decoded index responses, with the listed ids."""
    page = F.col("doc.result.pagination")
    return indexes.select(
        F.col("meta").getItem("category_id").alias("category_id"), "seq", F.col("reason").isNull().alias("usable"),
        page.getField("offset").alias("position"), F.coalesce(page.getField("total"), F.lit(0)).alias("total"),
        F.transform("doc.result.items.productId", lambda code: namespaced(SITE, code)).alias("ids"))


def current_crawls(pages: DataFrame) -> DataFrame:
    """The usable pages of each category from its latest first page on; ``total`` is that of the first page."""
    firsts = (pages.where("usable and position = 0").groupBy("category_id")
              .agg(F.max(F.struct("seq", "total")).alias("first")))
    return (pages.where("usable").drop("total").join(firsts, "category_id").where("seq >= first.seq")
            .select("category_id", "position", "first.total", "ids"))


def complete_categories(crawls: DataFrame, size: int = INDEX_PAGE_SIZE) -> DataFrame:
    """``(category_id)`` of the crawls that have a page at every multiple of ``size`` below their total."""
    wanted = F.when((F.col("position") % size == 0) & (F.col("position") < F.col("total")) & (F.col("position") > 0),
                    F.col("position"))
    return (crawls.groupBy("category_id", "total").agg(F.count_distinct(wanted).alias("further"))
            .where(F.col("further") >= F.ceil(F.col("total") / size) - 1).select("category_id"))


def listing_outcomes(pages: DataFrame, product: DataFrame, product_category: DataFrame) -> DataFrame:
    """``(product_id, outcome)`` of every active apparel product.

    ``listed``: a current crawl names it. ``withdrawn``: none does, and all its categories that the shop's
    index knows, at least one, were crawled completely. ``unchecked``: anything else.
    """
    crawls = current_crawls(pages)
    listed = crawls.select(F.explode("ids").alias("product_id")).distinct().withColumn("_listed", F.lit(True))
    complete = complete_categories(crawls).withColumn("_complete", F.lit(True))
    indexed = pages.select("category_id").where("category_id is not null").distinct().join(complete, "category_id", "left")
    checked = (product_category.join(indexed, "category_id").groupBy("product_id")
               .agg(F.every(F.coalesce("_complete", F.lit(False))).alias("_checked")))
    active = product.where(F.col("id").startswith(f"{SITE}_") & F.col("is_active")).select(F.col("id").alias("product_id"))
    outcome = F.when(F.col("_listed"), "listed").when(F.col("_checked"), "withdrawn").otherwise("unchecked")
    return (active.join(listed, "product_id", "left").join(checked, "product_id", "left")
            .select("product_id", outcome.alias("outcome")))
