"""Landed API responses: read with a declared schema, validate, decode per kind.

A response is usable when its HTTP status is 2xx, its body is a complete JSON object and every
required key of its kind is present and not null. Rows with equal ``seq`` are re-delivered
copies and count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.schemas import PAYLOAD_DDL, REQUIRED_KEYS, RESPONSES_DDL, SITE_OF_KIND

ENVELOPE = ["seq", "site", "kind", "fetched_at", "status", "meta"]


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses (parquet) with the declared envelope schema.

    ``path`` may be a flat table or one laid out by :func:`write_responses`; in the second case
    ``site`` and ``kind`` come from the folder names, and a job's filter on them skips the
    folders of every other kind.
    """
    return spark.read.schema(RESPONSES_DDL).parquet(path)


def write_responses(responses: DataFrame, path: str, mode: str = "append",
                    rows_per_task: int = 100_000) -> None:
    """Land responses partitioned by ``site`` and ``kind``.

    Every job reads one or two kinds, so with this layout a scan lists and reads only those
    folders. Rows are clustered by ``(site, kind)`` before the write so each task writes few
    files. Each kind is spread over tasks by ``seq``, as many as it takes for about
    ``rows_per_task`` rows each, so the write grows with the feed even if one kind is most of it.
    """
    spread = responses.count() // rows_per_task + 1
    columns = StructType.fromDDL(RESPONSES_DDL).fieldNames()
    (responses.select(*columns)
     .repartition("site", "kind", F.col("seq") % spread)
     .write.mode(mode).partitionBy("site", "kind").parquet(path))


def first_copies(responses: DataFrame) -> DataFrame:
    """``responses`` with one row for each ``seq``: re-delivered copies are left out.

    Copies are found by the addresses of their rows in the files, so bodies aren't shuffled. The first
    address of each ``seq`` stays. Only the addresses of the copies, which are rare, are joined with the
    rows, and adaptive execution sends them to all tasks if they are few. Responses that don't come
    straight from files have no addresses and are told apart by a shuffle of whole rows.
    """
    try:
        placed = responses.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return responses.dropDuplicates(["seq"])
    repeated = (placed.groupBy("seq").agg(F.min("_place").alias("_first"), F.count("*").alias("_copies"))
                .where("_copies > 1").select("seq", "_first"))
    return (placed.join(repeated, "seq", "left").where("_first is null or _place = _first")
            .select(*responses.columns))


def _key_column(doc: Column, key: str) -> Column:
    if key.startswith("meta."):
        return F.col("meta").getItem(key[len("meta."):])
    col = doc
    for part in key.split("."):
        col = col.getField(part)
    return col


def rejection_reason(doc: Column, required: Sequence[str]) -> Column:
    """``bad_status``, else ``bad_json``, else ``missing_key``, else null."""
    missing = reduce(lambda a, b: a | b, [_key_column(doc, k).isNull() for k in required],
                     F.lit(False))
    return (F.when(~F.col("status").between(200, 299), F.lit("bad_status"))
            .when(F.json_object_keys("body").isNull(), F.lit("bad_json"))
            .when(missing, F.lit("missing_key")))


def decode_responses(responses: DataFrame, kind: str, required: Sequence[str] | None = None,
                     site: str | None = None, dedupe: bool = True) -> DataFrame:
    """Decode one kind of response.

    Returns the envelope columns, ``doc`` (the body parsed with the kind's payload schema),
    ``reason`` (null for a usable response) and ``is_object`` (the body is a complete JSON
    object). ``required`` overrides the kind's required keys.
    Of copies with an equal ``seq`` one stays, see :func:`first_copies`.
    """
    required = REQUIRED_KEYS[kind] if required is None else tuple(required)
    site = site or SITE_OF_KIND[kind]
    doc = F.from_json("body", PAYLOAD_DDL[kind])
    rows = responses.filter((F.col("site") == site) & (F.col("kind") == kind))
    return ((first_copies(rows) if dedupe else rows)
           .select(*ENVELOPE, "body", doc.alias("doc"))
           .withColumn("reason", rejection_reason(F.col("doc"), required))
           .withColumn("is_object", F.json_object_keys("body").isNotNull())
           .drop("body"))


def usable(responses: DataFrame, kind: str, required: Sequence[str] | None = None,
           site: str | None = None, dedupe: bool = True) -> DataFrame:
    """Usable responses of one kind, each once.

    With ``dedupe=False`` re-delivered copies stay. Callers that take the first, last or distinct
    rows anyway save a shuffle of the parsed payloads that way.
    """
    return (decode_responses(responses, kind, required, site, dedupe)
            .filter(F.col("reason").isNull()).drop("reason", "is_object"))


def status_reason() -> Column:
    """Reason a response is rejected by its kind's rules, or null; reads ``status``, ``kind``,
    ``meta`` and ``body``.

    Every kind's required keys are checked in one pass: each check reads only the keys it needs
    through ``get_json_object``, so no payload is parsed in full.
    """
    missing_any = F.lit(False)
    for kind, keys in REQUIRED_KEYS.items():
        missing = reduce(lambda a, b: a | b, [_present(k).isNull() for k in keys], F.lit(False))
        missing_any = F.when(F.col("kind") == kind, missing).otherwise(missing_any)
    return (F.when(~F.col("status").between(200, 299), F.lit("bad_status"))
            .when(F.json_object_keys("body").isNull(), F.lit("bad_json"))
            .when(missing_any, F.lit("missing_key")))


def response_status(responses: DataFrame) -> DataFrame:
    """Every distinct response with ``accepted`` and ``reason``, judged by its kind's rules."""
    return (responses.select("seq", "site", "kind", status_reason().alias("reason"))
            .dropDuplicates(["seq"])
            .withColumn("accepted", F.col("reason").isNull())
            .select("seq", "site", "kind", "accepted", "reason"))


def _present(key: str) -> Column:
    """Non-null when ``key`` is present in the body (or meta) and not JSON null."""
    if key.startswith("meta."):
        return F.col("meta").getItem(key[len("meta."):])
    return F.get_json_object("body", "$." + key)
