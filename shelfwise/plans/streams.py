"""Stream runs over a folder: the landed responses table is consumed as a stream to the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import jobs
from shelfwise.session import new_run_dir
from shelfwise.streaming import ingest, quarantine


def _landing(folder: str) -> str:
    return f"{folder.rstrip('/')}/responses.parquet"


def stream_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected responses quarantined by the stream, read back from its sink."""
    run = new_run_dir(spark, "stream_reject_quarantine")
    query = quarantine.start_reject_quarantine(spark, _landing(folder), f"{run}/sink",
                                               f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/sink").select("seq", "site", "kind", "reason")


def stream_pending_tag_release(spark: SparkSession, folder: str) -> DataFrame:
    """Offer-tag links still waiting for their tag once the whole feed is consumed."""
    run = new_run_dir(spark, "stream_pending_tag_release")
    store = jobs.open_store(spark, f"{run}/store", folder)
    query = ingest.start_pending_tag_release(spark, _landing(folder), store,
                                             f"{run}/checkpoint")
    query.awaitTermination()
    return store.latest().pending.select("productinventory_id", "tag_id").distinct()


def incremental_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The offer table after the stream has applied every landed response."""
    run = new_run_dir(spark, "incremental_ingest_stream")
    store = jobs.open_store(spark, f"{run}/store", folder)
    query = ingest.start_incremental_ingest(spark, _landing(folder), store, f"{run}/checkpoint")
    query.awaitTermination()
    return store.latest().offer
