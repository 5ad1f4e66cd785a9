"""Streams end with the same tables as batch runs, for any split and across a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.sources.landed import response_status
from shelfwise.streaming import ingest, quarantine

SPLITS = 3


def _land(spark, folder, landing, parts):
    """Write the responses as ``parts`` files in seq order, one folder per part."""
    responses = spark.read.parquet(f"{folder}/responses.parquet")
    bounds = responses.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = responses.filter((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        path = f"{landing}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_parts(spark, paths, landing_stream, upto):
    for path in paths[:upto]:
        spark.read.parquet(path).coalesce(1).write.mode("overwrite").parquet(
            f"{landing_stream}/{path.rsplit('/', 1)[1]}")


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_incremental_ingest_equals_batch_across_restart(spark, small):
    scratch = tempfile.mkdtemp(prefix="stream-")
    parts = _land(spark, small, f"{scratch}/parts", SPLITS)
    landing = f"{scratch}/landing"
    store = jobs.open_store(spark, f"{scratch}/store", small)
    checkpoint = f"{scratch}/checkpoint"
    # First run sees only the first part, then stops.
    _copy_parts(spark, parts, landing, 1)
    ingest.start_incremental_ingest(spark, landing, store, checkpoint).awaitTermination()
    # Restart: the remaining parts land and the stream resumes from its checkpoint.
    _copy_parts(spark, parts, landing, SPLITS)
    ingest.start_incremental_ingest(spark, landing, store, checkpoint).awaitTermination()
    streamed = {tuple(r) for r in store.latest().offer.collect()}

    responses = spark.read.parquet(f"{small}/responses.parquet")
    base = jobs.open_store(spark, f"{scratch}/batch", small).latest()
    listing = jobs.compute_market_listing_ingest(responses, base)
    after = listing.apply_to(base)
    apparel = jobs.compute_apparel_product_ingest(responses, after)
    batch = {tuple(r) for r in apparel.output.collect()}
    assert streamed == batch


def test_reject_quarantine_exactly_once(spark, small):
    scratch = tempfile.mkdtemp(prefix="quarantine-")
    parts = _land(spark, small, f"{scratch}/parts", SPLITS)
    landing = f"{scratch}/landing"
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    _copy_parts(spark, parts, landing, 2)
    quarantine.start_reject_quarantine(spark, landing, sink, checkpoint).awaitTermination()
    # A re-delivered file of already seen responses (a copy) lands, then the rest.
    spark.read.parquet(parts[0]).coalesce(1).write.parquet(f"{landing}/again-000")
    _copy_parts(spark, parts, landing, SPLITS)
    quarantine.start_reject_quarantine(spark, landing, sink, checkpoint).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(sink).select("seq", "site", "kind", "reason")
           .collect()]
    status = response_status(spark.read.parquet(f"{small}/responses.parquet"))
    expected = {tuple(r) for r in status.filter(~F.col("accepted"))
                .select("seq", "site", "kind", "reason").collect()}
    assert len(got) == len(set(got))
    assert set(got) == expected
