"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on; the last returns
the pieces of the packed sequences. :func:`run` writes every stage's result to the shared folder
and hands it to the next, so a failure costs one stage at most. What a stage writes on its way is removed
with its end; the written results of all stages stay.

In every stage null texts count as empty, texts are read whole, other columns may hold anything and keep
their values, and an empty table stays empty. Repeated rows are documents of their own until the stage for
near-duplicates keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import mixing, packing, quality_rules, secret_scan, simhash
from shelfwise.session import lineage_scope, new_run_dir


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects; empty texts are among them."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; empty texts are one group."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind; texts without any stay as they are."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop and repeat documents so that the sources, null among them, meet their target weights."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1024 tokens; an empty text is its end token."""
    return packing.pack_documents(docs, size=1024)


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        written = new_run_dir(spark, "corpus")
        with lineage_scope(spark):
            stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
