"""Table specs of the catalog and payload schemas of the landed responses.

Every schema is declared; nothing is inferred from the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

RESPONSES_DDL = ("seq bigint, site string, kind string, fetched_at timestamp_ntz, status int, "
                 "meta map<string,string>, body string")


@dataclass(frozen=True)
class TableSpec:
    """A catalog table: its name, columns, key and what happens when a key already exists.

    policy: ``update`` (non-null incoming values overwrite), ``keep`` (insert new keys only, the
    stored row never changes) or ``append`` (no key; every row is added).
    """

    name: str
    ddl: str
    keys: tuple[str, ...]
    policy: str
    part_by: str = ""

    @property
    def part_key(self) -> str:
        """The column by which the stored table is parted; a job knows its values for all that it changes."""
        return self.part_by or self.keys[0]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CATEGORY = TableSpec("catalog_category",
                     "id string, name string, parent_id string, level int, deactivated boolean",
                     ("id",), "update")
TAG = TableSpec("catalog_tag", "id string, name string, group_id string", ("id",), "keep")
PRODUCT = TableSpec(
    "catalog_product",
    "id string, name string, description string, site_avg_rating double, "
    "site_reviews_count bigint, shop_code string, shop_url string, catch_copy string, "
    "can_choose_tags boolean, is_active boolean, modified_at timestamp_ntz",
    ("id",), "update")
PRODUCT_CATEGORY = TableSpec("catalog_product_category", "product_id string, category_id string",
                             ("product_id", "category_id"), "keep")
PRODUCT_IMAGE = TableSpec("catalog_product_image", "product_id string, url string",
                          ("product_id", "url"), "keep")
OFFER = TableSpec(
    "catalog_offer",
    "id string, product_id string, item_code string, site_price decimal(18,2), "
    "product_url string, name string, quantity int, status_code string, color_image string",
    ("id",), "update")
OFFER_TAG = TableSpec("catalog_offer_tag", "productinventory_id string, tag_id string",
                      ("productinventory_id", "tag_id"), "keep")
PENDING_TAG_LINK = TableSpec("pending_tag_links",
                             "productinventory_id string, tag_id string, first_seen timestamp_ntz",
                             (), "append", part_by="productinventory_id")
# Usable apparel details kept between stream batches, so a SKU response can find its detail, and whether
# it has come.
DETAIL_STATE = TableSpec(
    "apparel_detail_state",
    "seq bigint, item_code string, has_skus boolean, colors array<struct<displayCode:string,name:string>>, "
    "sizes array<struct<displayCode:string,name:string>>, chip map<string,string>",
    ("item_code", "seq"), "update")
# The product that each variant key was given by a stream, so that later batches decide alike.
VARIANT_STATE = TableSpec(
    "variant_state", "category_id string, shop_code string, catch_copy string, stored_id string",
    ("category_id", "shop_code", "catch_copy"), "append")

CATALOG_TABLES = (CATEGORY, TAG, PRODUCT, PRODUCT_CATEGORY, PRODUCT_IMAGE, OFFER, OFFER_TAG,
                  PENDING_TAG_LINK)
SPECS = {spec.name: spec for spec in CATALOG_TABLES + (DETAIL_STATE, VARIANT_STATE)}

_TAG_GROUPS = ("array<struct<tagGroupId:string, tagGroupName:string, "
               "tags:array<struct<tagId:string, tagName:string>>>>")
_TAXON = "array<struct<id:string, name:string, parents:array<struct<id:string>>>>"
_LABELS = "array<struct<displayCode:string, name:string>>"

# Payload schema of each response kind: only the fields the jobs read.
PAYLOAD_DDL = {
    "genre": ("current struct<genreId:string, genreName:string, genreLevel:int>, "
              "parents array<struct<genreId:string>>, "
              "children array<struct<genreId:string, genreName:string, genreLevel:int>>"),
    "listing": ("pageCount int, TagInformation " + _TAG_GROUPS + ", "
                "Items array<struct<itemCode:string, itemName:string, itemCaption:string, "
                "catchcopy:string, shopCode:string, shopUrl:string, itemUrl:string, "
                "itemPrice:decimal(18,2), reviewAverage:double, reviewCount:bigint, "
                "mediumImageUrls:array<string>, smallImageUrls:array<string>, "
                "tagIds:array<string>>>"),
    "tag": "tagGroups " + _TAG_GROUPS,
    "recheck": "Items array<struct<itemCode:string>>",
    "taxonomy": f"result struct<genders:{_TAXON}, classes:{_TAXON}, categories:{_TAXON}>",
    "index": ("result struct<items:array<struct<productId:string, priceGroup:string>>, "
              "pagination:struct<total:int, offset:int, count:int>>"),
    "detail": ("result struct<name:string, longDescription:string, "
               "rating:struct<average:double, count:bigint>, "
               "images:struct<main:map<string,struct<image:string>>, "
               "sub:array<struct<image:string>>, chip:map<string,string>>, "
               "breadcrumbs:map<string,struct<id:string, locale:string, level:int>>, "
               "tags:array<struct<group:string, groupName:string, tag:string, tagName:string>>, "
               f"colors:{_LABELS}, sizes:{_LABELS}>"),
    "sku": ("result struct<l2s:array<struct<l2Id:string, color:struct<displayCode:string>, "
            "size:struct<displayCode:string>>>, "
            "stocks:map<string,struct<quantity:int, statusLocalized:string>>, "
            "prices:map<string,struct<base:struct<value:decimal(18,2)>>>>"),
}

SITE_OF_KIND = {"genre": "market", "listing": "market", "tag": "market", "recheck": "market",
                "taxonomy": "apparel", "index": "apparel", "detail": "apparel", "sku": "apparel"}

# Keys a usable response of each kind must hold, present and not JSON null. ``meta.x`` names a
# request-context key rather than a body key.
REQUIRED_KEYS = {
    "genre": ("current",),
    "listing": ("Items", "pageCount", "meta.category_id"),
    "tag": ("tagGroups",),
    "recheck": ("Items", "meta.product_id"),
    "taxonomy": ("result.genders", "result.classes", "result.categories"),
    "index": ("result.items", "result.pagination", "meta.category_id"),
    "detail": ("result.name", "result.rating", "result.images", "result.breadcrumbs",
               "result.colors", "result.sizes", "meta.item_code"),
    "sku": ("result.l2s", "result.stocks", "result.prices", "meta.detail_seq"),
}

APPAREL_SHOP_URL = "https://apparel.example"
