"""Namespaced catalog ids: ``<site>_<native id>``, so several shops share one catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def namespaced(site: str, native: Column | str) -> Column:
    """``<site>_<native>``; a null native id stays null (``concat`` propagates nulls)."""
    return F.concat(F.lit(f"{site}_"), _col(native).cast("string"))


def site_of(key: Column | str) -> Column:
    """The text before the first ``_`` of an id, or null when the id has no ``_``."""
    key = _col(key)
    return F.when(F.instr(key, "_") > 0, F.substring_index(key, "_", 1))


def native_id(key: Column | str, site: str | None = None) -> Column:
    """The text after the first ``_`` (or after ``<site>_``), keeping any later underscores."""
    key = _col(key)
    if site is not None:
        prefix = f"{site}_"
        return F.when(key.startswith(prefix), F.substr(key, F.lit(len(prefix) + 1)))
    return F.when(F.instr(key, "_") > 0, F.substr(key, F.instr(key, "_") + 1))
