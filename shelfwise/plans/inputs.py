"""Opening a folder of landed responses and stored catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.catalog import Catalog
from shelfwise.sources.landed import read_responses


def responses_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_responses(spark, f"{folder.rstrip('/')}/responses.parquet")


def catalog_of(spark: SparkSession, folder: str) -> Catalog:
    return Catalog.from_folder(spark, folder)
