"""Apparel payloads: taxonomy, product details and SKU price/stock documents, flattened.

A SKU response names only the detail it belongs to (``meta.detail_seq``); colour and size names
and colour chip images come from that detail. SKU entries are checked one by one: an entry without
stock, price, colour name or size name is rejected alone, never the whole response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import namespaced
from shelfwise.functions.slugs import slug_column
from shelfwise.schemas import APPAREL_SHOP_URL
from shelfwise.session import cut_lineage

SITE = "apparel"
SIZE_GROUP = ("apparel_s1izes", "Sizes")
COLOUR_GROUP = ("apparel_c1olors", "Colors")
LEVEL_ARRAYS = ("genders", "classes", "categories")


def product_id_of(detail_meta: Column | None = None) -> Column:
    meta = F.col("meta") if detail_meta is None else detail_meta
    return namespaced(SITE, meta.getItem("item_code"))


def taxonomy_categories(taxonomies: DataFrame) -> DataFrame:
    """``(seq, level, pos, id, name, parent_id)``: genders, classes, categories as levels 1-3.

    The level comes from the array, not the payload; the parent is the last element of
    ``parents``. Ordering by ``(seq, level, pos)`` follows the document: genders, then classes,
    then categories, each in array order. The three arrays are joined into one per document,
    so each document is parsed once.
    """
    def level_rows(level: int, name: str) -> Column:
        def row(x: Column, i: Column) -> Column:
            last_parent = F.try_element_at(x.getField("parents"), F.lit(-1)).getField("id")
            return F.struct(F.lit(level).alias("level"), i.alias("pos"),
                            namespaced(SITE, x.getField("id")).alias("id"),
                            x.getField("name").alias("name"),
                            namespaced(SITE, last_parent).alias("parent_id"))

        return F.transform(F.coalesce(F.col(f"doc.result.{name}"), F.array()), row)

    rows = F.concat(*[level_rows(level, name) for level, name in enumerate(LEVEL_ARRAYS, 1)])
    return (taxonomies.select("seq", F.explode(rows).alias("r"))
            .select("seq", "r.level", "r.pos", "r.id", "r.name", "r.parent_id")
            .filter(F.col("id").isNotNull()))


def detail_products(details: DataFrame) -> DataFrame:
    """Product rows of detail responses, with ``seq`` and ``fetched_at`` for ordering."""
    r = F.col("doc.result")
    return details.select(
        "seq", "fetched_at", product_id_of().alias("id"), r.getField("name").alias("name"),
        r.getField("longDescription").alias("description"),
        F.coalesce(r.getField("rating").getField("average"), F.lit(0.0)).alias("site_avg_rating"),
        F.coalesce(r.getField("rating").getField("count"), F.lit(0).cast("bigint"))
        .alias("site_reviews_count"),
        F.lit(SITE).alias("shop_code"), F.lit(APPAREL_SHOP_URL).alias("shop_url"),
        F.lit(None).cast("string").alias("catch_copy"), F.lit(True).alias("can_choose_tags"))


def image_list(images: Column) -> Column:
    """Non-empty ``image`` values of ``main``; when none survive, those of ``sub``."""
    main = F.filter(F.transform(F.map_values(images.getField("main")),
                                lambda v: v.getField("image")),
                    lambda u: u.isNotNull() & (u != ""))
    sub = F.filter(F.transform(images.getField("sub"), lambda v: v.getField("image")),
                   lambda u: u.isNotNull() & (u != ""))
    return F.when(F.coalesce(F.size(main), F.lit(0)) > 0, main).otherwise(
        F.coalesce(sub, F.array().cast("array<string>")))


def detail_image_lists(details: DataFrame) -> DataFrame:
    """``(seq, product_id, urls)``: each detail's image list (URLs kept whole)."""
    return details.select("seq", product_id_of().alias("product_id"),
                          image_list(F.col("doc.result.images")).alias("urls"))


def breadcrumb_links(details: DataFrame) -> DataFrame:
    """Distinct ``(product_id, category_id)`` for every breadcrumb entry with an id."""
    return (details.select(product_id_of().alias("product_id"),
                           F.explode(F.map_values("doc.result.breadcrumbs")).alias("b"))
            .select("product_id", namespaced(SITE, F.col("b.id")).alias("category_id"))
            .filter(F.col("category_id").isNotNull() & F.col("product_id").isNotNull())
            .distinct())


def breadcrumb_categories(details: DataFrame) -> DataFrame:
    """``(seq, id, name, parent_id, level)`` from each detail's ``subcategory`` crumb."""
    crumbs = F.col("doc.result.breadcrumbs")
    sub = crumbs.getItem("subcategory")
    cat = crumbs.getItem("category")
    return (details.select("seq", namespaced(SITE, sub.getField("id")).alias("id"),
                           sub.getField("locale").alias("name"),
                           namespaced(SITE, cat.getField("id")).alias("parent_id"),
                           sub.getField("level").alias("level"))
            .filter(F.col("id").isNotNull()))


def detail_tags(details: DataFrame) -> DataFrame:
    """``(seq, tpos, sub, id, name, group_id)``: a group row (sub 0) then a tag row (sub 1).

    Both rows of a tag entry come out of one two-element array, so each detail is parsed once.
    An entry without a tag gives only its group row.
    """
    t = F.col("t")
    tags = details.select("seq", F.posexplode("doc.result.tags").alias("tpos", "t")).filter(
        t.getField("group").isNotNull())
    group_id = namespaced(SITE, t.getField("group"))
    group = F.struct(F.lit(0).alias("sub"), group_id.alias("id"),
                     t.getField("groupName").alias("name"),
                     F.lit(None).cast("string").alias("group_id"))
    member = F.struct(F.lit(1).alias("sub"),
                      F.concat(group_id, F.lit(":"), t.getField("tag")).alias("id"),
                      t.getField("tagName").alias("name"), group_id.alias("group_id"))
    return (tags.select("seq", "tpos", F.explode(F.array(group, member)).alias("r"))
            .select("seq", "tpos", "r.sub", "r.id", "r.name", "r.group_id")
            .filter(F.col("id").isNotNull()))


def detail_context(details: DataFrame) -> DataFrame:
    """What SKU responses need from their detail: ``(seq, item_code, colors, sizes, chip)``."""
    return details.select("seq", F.col("meta").getItem("item_code").alias("item_code"),
                          F.col("doc.result.colors").alias("colors"),
                          F.col("doc.result.sizes").alias("sizes"),
                          F.col("doc.result.images.chip").alias("chip"))


def _last_name(labels: Column, code: Column) -> Column:
    """Name of the last label entry with this display code (a repeated code: last one wins)."""
    return F.try_element_at(F.filter(labels, lambda x: x.getField("displayCode") == code),
                            F.lit(-1)).getField("name")


def sku_entries(skus: DataFrame, context: DataFrame) -> DataFrame:
    """Every ``l2s`` entry of usable SKU responses tied to a usable detail, checked.

    Columns: ``seq, fetched_at, pos, detail_seq, item_code, product_id, l2_id, colour_code,
    size_code, colour, size, price, quantity, status_code, chip_image, reason``; ``reason`` is null for an
    entry that counts, else ``missing_stock``, ``missing_price``, ``missing_colour`` or
    ``missing_size``.
    """
    stocks, prices = F.col("doc.result.stocks"), F.col("doc.result.prices")

    def checked(entry: Column) -> Column:
        l2 = entry.getField("l2Id")
        stock = F.try_element_at(stocks, l2)
        return F.struct(
            l2.alias("l2_id"), entry.getField("color").getField("displayCode").alias("colour_code"),
            entry.getField("size").getField("displayCode").alias("size_code"),
            F.coalesce(F.array_contains(F.map_keys(stocks), l2), F.lit(False)).alias("has_stock"),
            F.coalesce(F.array_contains(F.map_keys(prices), l2), F.lit(False)).alias("has_price"),
            F.try_element_at(prices, l2).getField("base").getField("value").alias("price"),
            stock.getField("quantity").alias("quantity"),
            stock.getField("statusLocalized").alias("status_code"))

    # Stocks and prices are looked up inside the response: exploded entries carry only their own.
    entries = skus.select(
        "seq", "fetched_at", F.col("meta").getItem("detail_seq").cast("bigint").alias("detail_seq"),
        F.posexplode(F.transform("doc.result.l2s", checked)).alias("pos", "l")).select(
        "seq", "fetched_at", "detail_seq", "pos", "l.*")
    colour = _last_name(F.col("colors"), F.col("colour_code"))
    size = _last_name(F.col("sizes"), F.col("size_code"))
    chip = F.try_element_at(F.col("chip"), F.col("colour_code"))
    reason = (F.when(~F.col("has_stock"), F.lit("missing_stock"))
              .when(~F.col("has_price"), F.lit("missing_price"))
              .when(colour.isNull(), F.lit("missing_colour"))
              .when(size.isNull(), F.lit("missing_size")))
    return entries.join(context.withColumnRenamed("seq", "detail_seq"), "detail_seq").select(
        "seq", "fetched_at", "pos", "detail_seq", "item_code",
        namespaced(SITE, F.col("item_code")).alias("product_id"), "l2_id", "colour_code",
        "size_code", colour.alias("colour"), size.alias("size"), "price", "quantity", "status_code",
        F.when(chip.isNull() | (chip == ""), F.lit("")).otherwise(chip).alias("chip_image"),
        reason.alias("reason"))


def label_slugs(labels: DataFrame) -> DataFrame:
    """``(label, slug)`` for the distinct labels of a ``label`` column."""
    return slug_column(labels.select("label").filter(F.col("label").isNotNull()).distinct())


def slugged_entries(entries: DataFrame) -> DataFrame:
    """Counted SKU entries with ``colour_slug``, ``size_slug`` and the offer ``id``.

    Slugs are computed once per distinct label. That vocabulary is written to the shared
    checkpoint folder before it is joined back twice (colour, size), so the entries are read
    once to build it and once to join, and the slug function runs once per label.
    """
    ok = entries.filter(F.col("reason").isNull())
    labels = ok.select(F.explode(F.array("colour", "size")).alias("label"))
    slugs = cut_lineage(label_slugs(labels))
    cs = slugs.select(F.col("label").alias("colour"), F.col("slug").alias("colour_slug"))
    ss = slugs.select(F.col("label").alias("size"), F.col("slug").alias("size_slug"))
    out = ok.join(cs, "colour").join(ss, "size")
    return out.withColumn("id", F.concat(F.col("product_id"), F.lit("-"), F.col("colour_slug"),
                                         F.lit("-"), F.col("size_slug")))


def sku_offer_rows(slugged: DataFrame) -> DataFrame:
    """Offer rows, with ``seq`` and ``pos`` kept for choosing among equal ids."""
    return slugged.select(
        "seq", "pos", "id", "product_id", F.col("product_id").alias("item_code"),
        F.col("price").alias("site_price"),
        F.concat(F.lit("https://apparel.example/products/"), F.col("item_code"), F.lit("/"))
        .alias("product_url"),
        F.concat(F.lit("Color: "), F.col("colour"), F.lit(" Size: "), F.col("size")).alias("name"),
        "quantity", "status_code", F.col("chip_image").alias("color_image"))


def option_tag_rows(slugged: DataFrame) -> DataFrame:
    """``(seq, pos, sub, id, name, group_id)``: the colour tag (sub 0) and size tag (sub 1)."""
    def tag(sub: int, slug: str, label: str, group: str) -> Column:
        return F.struct(F.lit(sub).alias("sub"),
                        F.concat(F.lit("apparel_"), F.col(slug)).alias("id"),
                        F.col(label).alias("name"), F.lit(group).alias("group_id"))

    both = F.array(tag(0, "colour_slug", "colour", COLOUR_GROUP[0]),
                   tag(1, "size_slug", "size", SIZE_GROUP[0]))
    return (slugged.select("seq", "pos", F.explode(both).alias("t"))
            .select("seq", "pos", "t.sub", "t.id", "t.name", "t.group_id"))


def option_groups(spark) -> DataFrame:
    """The two fixed option groups: sizes and colours."""
    return spark.createDataFrame([(SIZE_GROUP[0], SIZE_GROUP[1], None),
                                  (COLOUR_GROUP[0], COLOUR_GROUP[1], None)],
                                 "id string, name string, group_id string")


def option_links(slugged: DataFrame) -> DataFrame:
    """Distinct ``(productinventory_id, tag_id)``: each offer to its size and colour tags."""
    return (slugged.select(F.col("id").alias("productinventory_id"),
                           F.explode(F.array(F.concat(F.lit("apparel_"), F.col("size_slug")),
                                             F.concat(F.lit("apparel_"), F.col("colour_slug"))))
                           .alias("tag_id"))
            .distinct())
