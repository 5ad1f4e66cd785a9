"""Work lists: what to fetch next, computed from the catalog and the landed responses.

Nothing here fetches anything. Each list is a table of requests for the fetchers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import native_id

ROOT_GENRE = "0"
INDEX_PAGE_SIZE = 36


def genre_frontier(genres: DataFrame) -> DataFrame:
    """``(site, kind, genre_id)``: genres named as children but not fetched, plus the root.

    Each document yields its own genre (fetched) and its children (named) in one array, so it
    is parsed once; a genre is wanted when no row marks it fetched.
    """
    own = F.struct(F.col("doc.current.genreId").alias("genre_id"), F.lit(True).alias("fetched"))
    named = F.transform(F.coalesce(F.col("doc.children.genreId"), F.array()),
                        lambda g: F.struct(g.alias("genre_id"), F.lit(False).alias("fetched")))
    seen = (genres.select(F.explode(F.concat(F.array(own), named)).alias("r"))
            .select("r.genre_id", "r.fetched").filter(F.col("genre_id").isNotNull()))
    root = genres.sparkSession.createDataFrame([(ROOT_GENRE, False)],
                                               "genre_id string, fetched boolean")
    wanted = (seen.unionByName(root).groupBy("genre_id").agg(F.max("fetched").alias("fetched"))
              .filter(~F.col("fetched")))
    return wanted.select(F.lit("market").alias("site"), F.lit("genre").alias("kind"), "genre_id")


def numbered_pages(targets: DataFrame, listings: DataFrame, max_pages: int = 1) -> DataFrame:
    """``(category_id, page)``: page 1 of each target, then pages up to the count and the cap.

    The page count comes from the latest first page fetched for the category (1 if none).
    The upper bound is guarded so the sequence never counts down.
    """
    first_pages = (listings.filter(F.col("meta").getItem("page_num") == "1")
                   .select(F.col("meta").getItem("category_id").alias("category_id"), "seq",
                           F.col("doc.pageCount").alias("n"))
                   .groupBy("category_id").agg(F.max_by("n", "seq").alias("n")))
    bound = F.greatest(F.lit(1), F.least(F.lit(max_pages), F.coalesce(F.col("n"), F.lit(1))))
    return (targets.select("category_id").distinct().join(first_pages, "category_id", "left")
            .select("category_id", F.explode(F.sequence(F.lit(1), bound)).alias("page"))
            .select("category_id", F.col("page").cast("int")))


def offset_pages(targets: DataFrame, indexes: DataFrame,
                 limit: int = INDEX_PAGE_SIZE) -> DataFrame:
    """``(category_id, offset)``: offset 0 of each target, then every page below the total."""
    firsts = (indexes.filter(F.col("doc.result.pagination.offset") == 0)
              .select(F.col("meta").getItem("category_id").alias("category_id"), "seq",
                      F.col("doc.result.pagination.total").alias("total"))
              .groupBy("category_id").agg(F.max_by("total", "seq").alias("total")))
    top = F.greatest(F.coalesce(F.col("total"), F.lit(0)) - 1, F.lit(0))
    return (targets.select("category_id").distinct().join(firsts, "category_id", "left")
            .select("category_id",
                    F.explode(F.sequence(F.lit(0), top - top % limit, F.lit(limit)))
                    .alias("offset"))
            .select("category_id", F.col("offset").cast("int")))


def product_requests(indexes: DataFrame, details: DataFrame) -> DataFrame:
    """``(kind, item_code, price_group, detail_seq)``: detail requests and SKU requests.

    One detail request per distinct ``(productId, priceGroup)`` on the index pages, and one SKU
    request per detail received, carrying that detail's ``seq``.
    """
    wanted = (indexes.select(F.explode("doc.result.items").alias("i"))
              .select(F.col("i.productId").alias("item_code"),
                      F.col("i.priceGroup").alias("price_group"))
              .filter(F.col("item_code").isNotNull()).distinct()
              .select(F.lit("detail").alias("kind"), "item_code", "price_group",
                      F.lit(None).cast("bigint").alias("detail_seq")))
    skus = details.select(F.lit("sku").alias("kind"),
                          F.col("meta").getItem("item_code").alias("item_code"),
                          F.col("meta").getItem("price_group").alias("price_group"),
                          F.col("seq").alias("detail_seq"))
    return wanted.unionByName(skus)


def recheck_requests(stale: DataFrame, site: str = "market") -> DataFrame:
    """``(site, kind, product_id, item_code)``: one availability lookup per stale product."""
    return stale.select(F.lit(site).alias("site"), F.lit("recheck").alias("kind"),
                        F.col("id").alias("product_id"),
                        native_id("id", site).alias("item_code"))
