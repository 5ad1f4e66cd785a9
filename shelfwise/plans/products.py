"""Apparel plans: taxonomy, product details and SKU offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import namespaced
from shelfwise.functions.slugs import slug_column
from shelfwise.operators import apparel, merge
from shelfwise.plans.inputs import responses_of
from shelfwise.session import cut_lineage, new_run_dir
from shelfwise.sources.landed import usable


def details_of(responses: DataFrame) -> DataFrame:
    return usable(responses, "detail")


def sku_entries_of(responses: DataFrame) -> DataFrame:
    """Every checked SKU entry of usable SKU responses tied to a usable detail."""
    context = apparel.detail_context(details_of(responses))
    return apparel.sku_entries(usable(responses, "sku", ("result.l2s", "result.stocks",
                                                         "result.prices")), context)


def slugged_skus(responses: DataFrame) -> DataFrame:
    """Counted SKU entries with their colour and size slugs and offer id."""
    return apparel.slugged_entries(sku_entries_of(responses))


def taxonomy_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Three category levels of each taxonomy document; a repeated id keeps its first row."""
    rows = apparel.taxonomy_categories(usable(responses_of(spark, folder), "taxonomy"))
    first = merge.keep_first(rows, ["seq", "id"], ["level", "pos"])
    return first.select("seq", "id", "name", "parent_id", F.col("level").cast("int"))


def breadcrumb_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Subcategories named in product breadcrumbs, from the latest detail naming each."""
    rows = apparel.breadcrumb_categories(details_of(responses_of(spark, folder)))
    return merge.keep_last(rows, ["id"], ["seq"]).select("id", "name", "parent_id", "level")


def detail_products(spark: SparkSession, folder: str) -> DataFrame:
    """One product row per apparel product, from its latest detail."""
    rows = apparel.detail_products(details_of(responses_of(spark, folder)))
    return merge.keep_last(rows, ["id"], ["seq"]).drop("seq", "fetched_at")


def detail_images(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's images from its latest detail: main images, else secondary ones."""
    lists = apparel.detail_image_lists(details_of(responses_of(spark, folder)))
    latest = merge.keep_last(lists, ["product_id"], ["seq"])
    return (latest.select("product_id", F.explode("urls").alias("url")).distinct())


def breadcrumb_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each product to every category in its breadcrumbs."""
    return apparel.breadcrumb_links(details_of(responses_of(spark, folder)))


def detail_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive tag groups and tags, each from its earliest occurrence."""
    rows = apparel.detail_tags(details_of(responses_of(spark, folder)))
    return merge.keep_first(rows, ["id"], ["seq", "tpos", "sub"]).select("id", "name",
                                                                        "group_id")


def sku_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers from SKU entries: the latest SKU response wins, then the first entry.

    Entries that cannot become offers are written with their reason to a quarantine table in
    the shared folder. The checked entries are parsed once and feed both the quarantine and
    the offers.
    """
    entries = cut_lineage(sku_entries_of(responses_of(spark, folder)))
    quarantine = f"{new_run_dir(spark, 'sku_offers')}/quarantine"
    (entries.filter(F.col("reason").isNotNull()).select("seq", "pos", "l2_id", "reason")
     .write.mode("overwrite").parquet(quarantine))
    rows = apparel.sku_offer_rows(apparel.slugged_entries(entries))
    return merge.keep_last(rows, ["id"], ["seq", -F.col("pos")]).drop("seq", "pos")


def offer_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per apparel product, its offers in stock, low on stock and sold out in its latest SKU document.

    Tells which products to fetch again first. A product whose latest document has no countable
    entry is listed with zeros.
    """
    responses = responses_of(spark, folder)
    context = apparel.detail_context(details_of(responses))
    skus = usable(responses, "sku", ("result.l2s", "result.stocks", "result.prices"))
    owners = context.select(F.col("seq").alias("detail_seq"),
                            namespaced(apparel.SITE, F.col("item_code")).alias("product_id"))
    latest = cut_lineage(
        skus.select("seq", F.col("meta").getItem("detail_seq").cast("bigint").alias("detail_seq"))
        .join(owners, "detail_seq").groupBy("product_id").agg(F.max("seq").alias("seq")))
    entries = apparel.sku_entries(skus.join(latest.select("seq"), "seq", "left_semi"), context)
    offers = merge.keep_first(apparel.slugged_entries(entries), ["product_id", "id"], ["pos"])

    def with_status(status: str) -> Column:
        return F.count_if(F.col("status_code") == status)

    counts = offers.groupBy("product_id").agg(
        F.count("*").alias("offers"), with_status("In stock").alias("in_stock"),
        with_status("Low stock").alias("low_stock"), with_status("Sold out").alias("sold_out"))
    return (latest.select("product_id").join(counts, "product_id", "left")
            .fillna(0, ["offers", "in_stock", "low_stock", "sold_out"]))


def option_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The size and colour groups plus one tag per distinct colour or size slug."""
    slugged = slugged_skus(responses_of(spark, folder))
    rows = merge.keep_first(apparel.option_tag_rows(slugged), ["id"], ["seq", "pos", "sub"])
    return apparel.option_groups(spark).unionByName(rows.select("id", "name", "group_id"))


def option_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every SKU offer to its size tag and its colour tag."""
    slugged = slugged_skus(responses_of(spark, folder))
    return apparel.option_links(slugged)


def sku_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """SKU entries that cannot become offers, with the reason, to monitor the SKU feed.

    ``reason`` is the first failed check of ``missing_stock``, ``missing_price``,
    ``missing_colour`` and ``missing_size``; the rest of the response still counts.
    """
    entries = sku_entries_of(responses_of(spark, folder))
    return entries.filter(F.col("reason").isNotNull()).select("seq", "pos", "l2_id", "reason")


def slug_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Every colour and size label with its slug, flagging labels whose slugs collide."""
    details = details_of(responses_of(spark, folder))
    labels = (details.select(F.explode(F.concat(
        F.coalesce(F.col("doc.result.colors"), F.array().cast("array<struct<displayCode:string,"
                                                              "name:string>>")),
        F.coalesce(F.col("doc.result.sizes"), F.array().cast("array<struct<displayCode:string,"
                                                             "name:string>>"))))
        .alias("x")).select(F.col("x.name").alias("label"))
        .filter(F.col("label").isNotNull()).distinct())
    slugs = slug_column(labels)
    sizes = slugs.groupBy("slug").agg(F.count("*").alias("_n"))
    return (slugs.join(sizes, "slug")
            .select("label", "slug", (F.col("_n") > 1).alias("collides")))


def sku_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Offer ids produced by more than one colour-and-size pair whose labels share slugs."""
    slugged = slugged_skus(responses_of(spark, folder))
    return (slugged.groupBy("id")
            .agg(F.count_distinct("colour_code", "size_code").alias("combos"))
            .filter(F.col("combos") > 1))
