"""What differs between two states of a keyed table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame, key: str, old: dict[str, str]) -> DataFrame:
    """One row per key that was added, removed or changed.

    Returns the key, ``change``, ``changed_columns`` (sorted, empty unless changed), the former values of the
    columns in ``old`` under the names given there, and all other columns as they are after or, if
    removed, were before. Two nulls are equal, a null and a value differ.
    """
    columns = [column for column in after.columns if column != key]
    was, now = before.withColumn("_was", F.lit(True)), after.withColumn("_now", F.lit(True))
    both = was.alias("b").join(now.alias("a"), key, "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"b.{column}").eqNullSafe(F.col(f"a.{column}")), column) for column in sorted(columns)]))
    change = F.when(F.col("_was").isNull(), "added").when(F.col("_now").isNull(), "removed").otherwise("changed")
    found = both.withColumn("change", change).withColumn("_differing", differing).where(
        (F.col("change") != "changed") | (F.size("_differing") > 0))
    return found.select(
        key, "change", F.when(F.col("change") == "changed", F.col("_differing"))
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.col(f"b.{column}").alias(name) for column, name in old.items()],
        *[F.when(F.col("change") == "removed", F.col(f"b.{column}")).otherwise(F.col(f"a.{column}")).alias(column)
          for column in columns])
