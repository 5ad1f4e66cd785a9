"""Price history: from single observations to periods with one price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.merge import keep_first


def listed_prices(entries: DataFrame) -> DataFrame:
    """``(id, seq, fetched_at, price)`` of listing entries, whose pages name each item once."""
    return entries.select(F.col("offer_id").alias("id"), "seq", "fetched_at", "price")


def sku_prices(slugged: DataFrame) -> DataFrame:
    """``(id, seq, fetched_at, price)``: the first entry of each offer in each SKU document."""
    rows = slugged.select("id", "seq", "fetched_at", "pos", "price")
    return keep_first(rows, ["seq", "id"], ["pos"]).select("id", "seq", "fetched_at", "price")


def price_periods(observations: DataFrame) -> DataFrame:
    """``(id, valid_from, valid_to, site_price, observations)`` from ``(id, seq, fetched_at, price)``.

    Observations count in the order in which they were made, so a late response lands where it
    belongs. Of several at one moment the highest ``seq`` counts, which also settles re-delivered
    copies; null prices are no observations. A price that returns later starts a new period. The
    last period is open: its ``valid_to`` is null.
    """
    seen = (observations.where("id is not null and price is not null")
            .groupBy("id", "fetched_at")
            .agg(F.max_by(F.col("price").cast("decimal(18,2)"), "seq").alias("site_price")))
    # All steps below keep the partitioning by offer, so they share one shuffle.
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    changed = ~F.col("site_price").eqNullSafe(F.lag("site_price").over(by_time))
    periods = (seen.withColumn("changed", changed.cast("long"))
               .withColumn("period", F.sum("changed").over(by_time))
               .groupBy("id", "period")
               .agg(F.min("fetched_at").alias("valid_from"), F.min("site_price").alias("site_price"),
                    F.count("*").alias("observations")))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("period"))
    return periods.select("id", "valid_from", following.alias("valid_to"), "site_price", "observations")
