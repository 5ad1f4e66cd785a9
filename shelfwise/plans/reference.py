"""Reference SQL: independent statements of what queries return, for testing.

Each ``sql/<query>.sql`` file is written for DuckDB over views named after the tables
(``responses``, ``catalog_product``, ...). The Spark plans never use them; tests run both and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    folder = resources.files("shelfwise.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
