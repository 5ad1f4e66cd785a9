"""Incremental ingestion: apply landed responses to the catalog micro-batch by micro-batch.

State lives in tables of the catalog store, not in memory: the catalog itself, the pending
offer-tag links, and for each apparel product its newest detail and those still waiting for their SKU
response. Each micro-batch
is applied to the latest complete version and written as one new version that notes the stream's
batch id, so a replayed batch (after a restart) is recognised and skipped, and a stopped query
resumes from its checkpoint without losing or repeating a batch. Streams are told apart by their
checkpoint folder.

Responses must arrive in ``seq`` order. A response whose ``seq`` is not above the highest one
already applied (a late copy, or an out-of-order delivery) changes nothing and is quarantined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import market, variants
from shelfwise.plans import jobs
from shelfwise.schemas import SITE_OF_KIND
from shelfwise.session import cut_lineage, lineage_scope
from shelfwise.sources.catalog import CatalogStore, Change, VersionTaken
from shelfwise.sources.landed import usable
from shelfwise.streaming.landing import landed_stream


#: The jobs of a batch, in order, and the kinds of response that give them something to do.
STEPS = {"market_category_tree": {"genre"}, "apparel_category_tree": {"taxonomy"}, "market_listing_ingest": {"listing"},
         "apparel_product_ingest": {"detail", "sku"}, "tag_backfill": {"tag", "listing"}}
LINK = ["productinventory_id", "tag_id"]
#: Attempts at a batch whose version other writers publish first.
ATTEMPTS = 5


def _marks(stream: str) -> tuple[str, str]:
    """Where a stream notes its last batch and highest ``seq``; the store carries both along."""
    return f"stream.{stream}.batch_id", f"stream.{stream}.max_seq"


def _batch_bounds(store: CatalogStore, batch: DataFrame, batch_id: int, stream: str):
    """Skip replays; split the batch into new rows and rows at or below the applied ``seq``.

    Also returns what to note in the version, and the kinds of the new responses.
    """
    catalog = store.latest()
    last_batch, last_seq = _marks(stream)
    if batch_id <= int(catalog.meta.get(last_batch, "-1")):
        return None
    applied = int(catalog.meta.get(last_seq, "-1"))
    fresh = batch.filter(F.col("seq") > applied)
    late = batch.filter(F.col("seq") <= applied).select(
        "seq", "site", "kind", F.lit("out_of_order").alias("reason"))
    top, kinds = fresh.agg(F.max("seq"), F.collect_set(F.when(F.col("kind").isin(*SITE_OF_KIND), F.col("kind")))).first()
    return catalog, fresh, late, {last_batch: str(batch_id),
                                  last_seq: str(max(applied, top if top is not None else -1))}, set(kinds)


def apply_catalog_batch(store: CatalogStore, batch: DataFrame, batch_id: int,
                        stream: str = "ingest") -> None:
    """Apply one micro-batch of responses with every ingestion job, as one version.

    ``stream`` names the stream that the batch belongs to, as several may feed one store.
    Lineage tables written while the batch is applied are removed once it is committed.
    """
    with lineage_scope(store.spark):
        _apply_catalog_batch(store, batch, batch_id, stream)


def _apply_catalog_batch(store: CatalogStore, batch: DataFrame, batch_id: int,
                         stream: str) -> None:
    bounds = _batch_bounds(store, batch, batch_id, stream)
    if bounds is None:
        return
    catalog, fresh, late, marks, kinds = bounds
    fresh = fresh.persist()
    catalog = store.stage(catalog, {}, {"quarantine_out_of_order": late})
    for name, wanted in STEPS.items():
        if not kinds & wanted:
            continue
        if name == "apparel_product_ingest":
            result = jobs.compute_apparel_product_ingest(fresh, catalog, catalog.table("apparel_detail_state"))
        elif name == "market_listing_ingest":
            # Variant keys keep the product that they were first given, however the feed is cut into
            # batches. The first batch starts from the products stored before the stream.
            first = "variant_state" not in catalog.paths
            decided = cut_lineage(variants.stored_variant_index(catalog.product, catalog.product_category)
                                  ) if first else catalog.table("variant_state")
            result = jobs.compute_market_listing_ingest(fresh, catalog, decided)
            new = result.extra.pop("variants_seen").join(
                decided, ["category_id", "shop_code", "catch_copy"], "left_anti")
            result.appended["variant_state"] = decided.unionByName(new) if first else new
        else:
            result = jobs.JOBS[name](fresh, catalog)
        # Each step writes the parts of the tables that it touches, and the next one starts from there.
        # Readers see them all at once, when the version is published.
        rejected = {k: v for k, v in result.extra.items() if k.startswith("quarantine")}
        catalog = store.stage(catalog, result.changed, rejected, result.appended)
    store.publish(catalog, marks)
    fresh.unpersist()


def apply_pending_batch(store: CatalogStore, batch: DataFrame, batch_id: int,
                        stream: str = "pending_tags") -> None:
    """Track links waiting for unknown tags: add new ones, release those whose tag arrived."""
    bounds = _batch_bounds(store, batch, batch_id, stream)
    if bounds is None:
        return
    catalog, fresh, late, marks, _ = bounds
    listings = usable(fresh, "listing", ("Items",))
    tag_rows = (market.tag_rows(listings, "TagInformation")
                .unionByName(market.tag_rows(usable(fresh, "tag"), "tagGroups")))
    tag = jobs.insert_tags(tag_rows, ("seq", "gpos", "tpos"))
    known = tag.apply(catalog.tag).select(F.col("id").alias("tag_id"))
    pairs = market.entry_tag_pairs(market.listing_entries(listings, drop_repeats=False))
    released = (catalog.pending.select(*LINK).unionByName(pairs.select(*LINK)).distinct()
                .join(known, "tag_id", "left_semi"))
    waiting = (pairs.join(known, "tag_id", "left_anti").groupBy(*LINK).agg(F.min("fetched_at").alias("first_seen"))
               .join(catalog.pending, LINK, "left_anti"))
    pending = Change(released.select(LINK[0]).unionByName(waiting.select(LINK[0])), lambda stored: stored.join(
        released, LINK, "left_anti").select(*stored.columns).unionByName(waiting))
    store.commit({"catalog_tag": tag, "pending_tag_links": pending}, meta=marks,
                 extra={"quarantine_out_of_order": late},
                 appended={"catalog_offer_tag": released.join(catalog.offer_tag, LINK, "left_anti")})


def _retried(apply: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``apply``, run again on the new version if another writer was faster."""
    def run(batch: DataFrame, batch_id: int) -> None:
        for left in reversed(range(ATTEMPTS)):
            try:
                return apply(batch, batch_id)
            except VersionTaken:
                if not left:
                    raise
    return run


def start_batches(spark: SparkSession, landing: str, checkpoint: str,
                  apply: Callable[[DataFrame, int], None], available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``apply(batch, batch_id)`` for every micro-batch of landed responses."""
    writer = (landed_stream(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(_retried(apply)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def start_incremental_ingest(spark: SparkSession, landing: str, store: CatalogStore,
                             checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start applying landed responses to the catalog in ``store``."""
    return start_batches(spark, landing, checkpoint,
                         lambda df, i: apply_catalog_batch(store, df, i, checkpoint), available_now,
                         max_files_per_trigger)


def start_pending_tag_release(spark: SparkSession, landing: str, store: CatalogStore,
                              checkpoint: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start tracking pending offer-tag links as listings and tag documents land."""
    return start_batches(spark, landing, checkpoint,
                         lambda df, i: apply_pending_batch(store, df, i, checkpoint), available_now,
                         max_files_per_trigger)
