"""Running the reference SQL of a query on DuckDB and comparing it with the Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from importlib import resources

import duckdb

TABLES = ("responses", "catalog_category", "catalog_tag", "catalog_product",
          "catalog_product_category", "catalog_product_image", "catalog_offer",
          "catalog_offer_tag", "pending_tag_links")


def reference_sql(name: str) -> str | None:
    path = resources.files("shelfwise.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return (f"spark={sum(a.values())} duckdb={sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
