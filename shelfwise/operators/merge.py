"""Keyed table maintenance: first-row selection, inserts, updates, upserts and deletes.

Every operator returns the next state of a table as a DataFrame; writing it is the store's job.
Order is always explicit: "first" and "latest" follow ``(seq, pos)`` columns, never the order in
which Spark happens to see rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import TableSpec


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order`` (ascending).

    Implemented as ``min_by`` in an aggregate rather than a ranking window: the aggregate
    combines rows map-side before the shuffle, so a key that holds a large share of all rows is
    reduced on every executor instead of landing whole in one task.
    """
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return (rows.groupBy(*keys).agg(picked.alias("_first"))
            .select(*keys, *[F.col("_first").getField(c).alias(c) for c in rest]))


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the last row per key by ``order`` (ascending), with a map-side-combined ``max_by``."""
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*order_cols))
    return (rows.groupBy(*keys).agg(picked.alias("_last"))
            .select(*keys, *[F.col("_last").getField(c).alias(c) for c in rest]))


def latest_values(rows: DataFrame, keys: Sequence[str], values: Sequence[str],
                  seq: str = "seq", pos: str | Sequence[str] = "pos") -> DataFrame:
    """Per key and column, the non-null value from the highest ``seq``; within it, lowest ``pos``.

    This applies both order rules of an upsert batch at once: a later response overwrites an
    earlier one, but inside one response the first row wins. Null never wins. ``pos`` may name
    several columns, compared in order.
    """
    within = [pos] if isinstance(pos, str) else list(pos)
    rank = F.struct(F.col(seq), *[-F.col(p) for p in within])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in values]
    return rows.groupBy(*keys).agg(*aggs)


def update_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update stored rows from ``rows`` (one row per key, null meaning "not supplied").

    Only supplied columns change; input keys that are not stored are ignored. A left join keeps
    the stored table's row count and partitioning.
    """
    keys = list(keys)
    supplied = [c for c in rows.columns if c not in keys and c in target.columns]
    joined = target.alias("t").join(rows.alias("r"), keys, "left")
    out = [F.col(k) for k in keys]
    for c in target.columns:
        if c in keys:
            continue
        if c in supplied:
            out.append(F.coalesce(F.col(f"r.{c}"), F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}"))
    return joined.select(*out).select(*target.columns)


def upsert_rows(target: DataFrame, rows: DataFrame, spec: TableSpec,
                defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert new keys and update stored ones from ``rows`` (one row per key).

    A supplied non-null value overwrites; null never does. Columns that ``rows`` lacks keep their
    stored value, and new keys take ``defaults`` (else null) for them.
    """
    keys = list(spec.keys)
    defaults = defaults or {}
    marked = target.withColumn("_stored", F.lit(True))
    joined = marked.alias("t").join(rows.alias("r"), keys, "full_outer")
    is_new = F.col("t._stored").isNull()
    out = [F.col(k) for k in keys]
    for c in spec.columns:
        if c in keys:
            continue
        old = F.col(f"t.{c}")
        if c in defaults:
            old = F.when(is_new, defaults[c]).otherwise(old)
        if c in rows.columns:
            out.append(F.coalesce(F.col(f"r.{c}"), old).alias(c))
        else:
            out.append(old.alias(c))
    return joined.select(*out).select(*spec.columns)


def insert_missing(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                   order: Sequence[str] = ("seq", "pos")) -> DataFrame:
    """Insert keys the target lacks, each from its earliest row; stored rows never change."""
    keys = list(keys)
    first = keep_first(rows, keys, order).select(*target.columns)
    new = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new)


def delete_by_key(target: DataFrame, ids: DataFrame, field: str, id_column: str = "id") -> DataFrame:
    """Remove the target rows whose ``field`` is in ``ids``; unknown ids have no effect."""
    drop = ids.select(F.col(id_column).alias(field)).distinct()
    return target.join(drop, field, "left_anti").select(*target.columns)


def prune_images(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace each refreshed product's images by its fresh list; others stay as stored.

    ``fresh`` holds ``(product_id, url)`` for the products that got a new non-empty list.
    Stored rows of those products are dropped (anti join on the product) and the fresh distinct
    rows are added.
    """
    fresh = fresh.select("product_id", "url").distinct()
    untouched = stored.join(fresh.select("product_id").distinct(), "product_id", "left_anti")
    return untouched.unionByName(fresh.select(*stored.columns))


def classify_changes(rows: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Label each distinct incoming key ``insert``, ``update`` or ``skip`` from the policy.

    Values are never compared: a stored key is an update (or a skip for insert-only tables)
    even when nothing differs.
    """
    keys = list(spec.keys)
    incoming = rows.select(*keys).distinct()
    stored = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
    existing = "update" if spec.policy == "update" else "skip"
    return (incoming.join(stored, keys, "left")
            .select(*keys, F.when(F.col("_stored"), F.lit(existing))
                    .otherwise(F.lit("insert")).alias("action")))


def substitute_keys(rows: DataFrame, column: str, lookup: DataFrame, match_field: str,
                    pk: str = "id", out: str = "substituted") -> DataFrame:
    """Replace a natural key by the lookup's primary key; each value needs exactly one match.

    Adds ``out`` (the primary key, or null) and ``reason``: null when exactly one distinct key
    matched, ``no_match`` when none (or the value is null), ``many_matches`` when several did.
    The lookup is reduced to one row per natural key before the join, so input rows are never
    multiplied.
    """
    matches = (lookup.filter(F.col(match_field).isNotNull())
               .groupBy(F.col(match_field).alias("_nk"))
               .agg(F.count_distinct(pk).alias("_n"), F.min(pk).alias("_pk")))
    joined = rows.join(matches, rows[column] == matches["_nk"], "left")
    return (joined
            .withColumn(out, F.when(F.col("_n") == 1, F.col("_pk")))
            .withColumn("reason", F.when(F.col("_n") == 1, F.lit(None).cast("string"))
                        .when(F.col("_n") > 1, F.lit("many_matches"))
                        .otherwise(F.lit("no_match")))
            .drop("_nk", "_n", "_pk"))


def conform_batch(batches: DataFrame, spec: TableSpec, batch_key: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Shape column batches to a table spec.

    ``batches`` holds one row per batch with one array column per field (parallel column
    arrays). Fields the spec declares and the batch carries are kept, in declared order, and the
    arrays are zipped into rows. A batch whose arrays differ in length is rejected whole (its
    rows could not be aligned), as is every row whose key is null.
    Returns ``(rows, rejects)``; rejects carry ``batch_key`` and ``reason``.
    """
    fields = [c for c in spec.columns if c in batches.columns]
    sizes = [F.size(F.col(c)) for c in fields]
    equal = F.lit(True)
    for s in sizes[1:]:
        equal = equal & (s == sizes[0])
    checked = batches.withColumn("_equal", equal)
    rejects_len = (checked.filter(~F.col("_equal"))
                   .select(batch_key, F.lit("unequal_lengths").alias("reason")))
    zipped = (checked.filter(F.col("_equal"))
              .select(batch_key, F.posexplode(F.arrays_zip(*[F.col(c) for c in fields]))
                      .alias("pos", "_row"))
              .select(batch_key, "pos", *[F.col("_row").getField(c).alias(c) for c in fields]))
    key_null = F.lit(False)
    for k in spec.keys:
        if k in fields:
            key_null = key_null | F.col(k).isNull()
    rows = zipped.filter(~key_null)
    rejects_key = zipped.filter(key_null).select(batch_key, F.lit("null_key").alias("reason"))
    return rows, rejects_len.unionByName(rejects_key)
