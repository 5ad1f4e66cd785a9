"""Continuous quarantine of unusable responses, exactly once across restarts.

Each landed response is judged as in :func:`shelfwise.sources.landed.response_status`. Rejects
are de-duplicated on ``seq`` with streaming state (so a re-delivered copy adds nothing, in the
same batch or any later one) and appended to a parquet sink whose commit log, together with the
checkpoint, makes every reject land exactly once even when the query is stopped and restarted.
Only rejects enter the state, so it grows with the number of bad responses, not with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.landed import status_reason
from shelfwise.streaming.landing import landed_stream


def rejects_of(responses: DataFrame) -> DataFrame:
    """``(seq, site, kind, reason)`` of rejected responses (copies not yet removed)."""
    return (responses.select("seq", "site", "kind", status_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def start_reject_quarantine(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the quarantine stream from ``landing`` into the parquet folder ``sink``."""
    rejects = rejects_of(landed_stream(spark, landing, max_files_per_trigger)).dropDuplicates(
        ["seq"])
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()
