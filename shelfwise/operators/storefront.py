"""What a shop front reads: nested product documents for its search index, and filter counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.hierarchy import category_ancestors, is_active, subtree_products
from shelfwise.sources.catalog import Catalog


def product_tags(offer: DataFrame, offer_tag: DataFrame) -> DataFrame:
    """Distinct ``(product_id, tag_id)``: the tags of each product's offers."""
    owners = offer.select(F.col("id").alias("productinventory_id"), "product_id")
    return (offer_tag.select("productinventory_id", "tag_id").join(owners, "productinventory_id")
            .select("product_id", "tag_id").distinct())


def _sorted_set(column: str | Column, name: str) -> Column:
    return F.sort_array(F.collect_set(column)).alias(name)


def search_documents(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """One nested document per active product: its texts, price range, images, categories and tags.

    Categories include all ancestors; inactive ones are left out, but not what lies above them.
    Unknown tags are left out. The lists are sorted and empty rather than null. Every list is
    aggregated by product before it meets the product's texts, so these are shuffled once.
    """
    named = F.struct("id", "name")
    categories = catalog.category.where(is_active()).select(
        F.col("id").alias("category_id"), named.alias("entry"))
    tags = catalog.tag.select(F.col("id").alias("tag_id"), named.alias("entry"))
    parts = [
        catalog.offer.groupBy("product_id").agg(
            F.count("*").alias("offers"), F.min("site_price").alias("min_price"),
            F.max("site_price").alias("max_price")),
        catalog.product_image.groupBy("product_id").agg(_sorted_set("url", "image_urls")),
        subtree_products(spark, catalog.category, catalog.product_category)
        .join(categories, "category_id").groupBy("product_id").agg(_sorted_set("entry", "categories")),
        product_tags(catalog.offer, catalog.offer_tag)
        .join(tags, "tag_id").groupBy("product_id").agg(_sorted_set("entry", "tags")),
    ]
    documents = catalog.product.where("is_active").select(
        F.col("id").alias("product_id"), "name", "description", "shop_code")
    for part in parts:
        documents = documents.join(part, "product_id", "left")

    def filled(name: str) -> Column:
        return F.coalesce(name, F.array().cast(documents.schema[name].dataType)).alias(name)

    return documents.select(
        F.col("product_id").alias("id"), "name", "description", "shop_code",
        F.coalesce("offers", F.lit(0).cast("long")).alias("offers"), "min_price", "max_price",
        filled("image_urls"), filled("categories"), filled("tags"))


def tag_facets(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """``(category_id, tag_id, group_id, tag_name, products)``: active products per category and tag.

    A product counts in its categories and in all above them, once each. Both sides of the join are
    distinct by product, so plain counts do, which are summed up before the shuffle. Tag names are
    added to the counts, not to the links, as one tag may hold a large share of all links.
    """
    active = catalog.product.where("is_active").select(F.col("id").alias("product_id"))
    shown = catalog.category.where(is_active()).select(F.col("id").alias("ancestor_id"))
    closure = category_ancestors(spark, catalog.category).join(shown, "ancestor_id", "left_semi")
    placed = subtree_products(spark, catalog.category, catalog.product_category, closure)
    counts = (placed.join(active, "product_id", "left_semi")
              .join(product_tags(catalog.offer, catalog.offer_tag), "product_id")
              .groupBy("category_id", "tag_id").agg(F.count("*").alias("products")))
    tags = catalog.tag.where("group_id is not null").select(
        F.col("id").alias("tag_id"), "group_id", F.col("name").alias("tag_name"))
    return counts.join(tags, "tag_id").select("category_id", "tag_id", "group_id", "tag_name", "products")
