"""A stream of landed responses from a folder (or single file) of parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import RESPONSES_DDL


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts.

    The source wants a folder or a glob. A single ``*.parquet`` file is turned into a glob that
    matches exactly that name (its first letter as a one-character class).
    """
    path = path.rstrip("/")
    if not path.endswith(".parquet"):
        return path
    folder, _, name = path.rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}"


def landed_stream(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream, read with the declared envelope schema.

    Files are found in nested folders too (landing zones are often split by date or fetcher). In
    the layout of :func:`shelfwise.sources.landed.write_responses`, ``site`` and ``kind`` are folder
    names and not in the files, so they are taken from the path where a row lacks them.
    """
    reader = spark.readStream.schema(RESPONSES_DDL).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(stream_source_path(path))

    def named(column: str) -> Column:
        in_path = F.regexp_extract(F.col("_metadata.file_path"), f"/{column}=([^/]+)/", 1)
        return F.coalesce(column, in_path).alias(column)

    return rows.select(*[named(c) if c in ("site", "kind") else c for c in rows.columns])
