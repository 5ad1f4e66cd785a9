"""Repairing stored tables: rows whose owner is gone, repeated keys, and lost ancestor links.

What is wrong with a table is found by counting its keys, without its wide columns. These counts say which rows
change, so that only the parts of the table that hold them are read in full and written anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.merge import keep_first


def key_changes(rows: DataFrame, keys: Sequence[str], owner: str | None = None,
                owners: DataFrame | None = None) -> DataFrame:
    """``(*keys, rows_before, rows_after)`` of the keys whose number of rows has to change.

    Each key stays once if the ``owner`` column of any of its rows is among the ids in ``owners``, else it
    goes; without an owner each stays once. A column ``stored`` of 0 marks rows that are to be added.
    """
    stored = F.col("stored") if "stored" in rows.columns else F.lit(1)
    counted = rows.groupBy(*dict.fromkeys([*keys, *([owner] if owner else [])])).agg(F.sum(stored).alias("_n"))
    counted = counted.withColumn("_kept", F.lit(1))
    if owners is not None:
        known = owners.select(F.col("id").alias(owner), F.lit(1).alias("_known")).distinct()
        counted = counted.join(known, owner, "left").withColumn("_kept", F.coalesce("_known", F.lit(0)))
    return (counted.groupBy(*keys).agg(F.sum("_n").alias("rows_before"), F.max("_kept").cast("long").alias("rows_after"))
            .where("rows_before <> rows_after"))


def apply_key_changes(stored: DataFrame, changes: DataFrame, keys: Sequence[str], owner: str | None = None,
                      owners: DataFrame | None = None) -> DataFrame:
    """``stored`` with the result of :func:`key_changes` in place.

    Of repeated keys the row with the smallest other columns stays, in their order, among those whose owner
    exists. Keys to be added are complete rows.
    """
    changed = changes.select(*[F.col(key).alias(f"_{key}") for key in keys], "rows_after")
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    untouched = stored.join(changed, same, "left_anti")
    rest = [column for column in stored.columns if column not in keys]
    if not rest:
        return untouched.unionByName(changes.where("rows_after = 1").select(*stored.columns))
    repeated = stored.join(changed.where("rows_after = 1"), same, "left_semi")
    if owners is not None:
        repeated = repeated.join(owners.select(F.col("id").alias(owner)), owner, "left_semi")
    return untouched.unionByName(keep_first(repeated, keys, rest).select(*stored.columns))


def lost_ancestors(product_category: DataFrame, closure: DataFrame, site: str = "market") -> DataFrame:
    """``(product_id, category_id)``: the links of a shop's products to all that lies above their categories."""
    links = product_category.where(F.col("product_id").startswith(f"{site}_"))
    return (links.join(closure.where("depth > 0"), "category_id")
            .select("product_id", F.col("ancestor_id").alias("category_id")).distinct())
