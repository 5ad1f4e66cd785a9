"""Slugs of colour and size labels.

A slug is the label decomposed with Unicode NFKD, stripped of non-ASCII characters, lower-cased,
reduced to letters, digits, ``_``, white space and ``-``, with each run of white space and ``-``
turned into one ``-`` and ``-``/``_`` trimmed from both ends. Spark has no Unicode normalisation,
so the first two steps are one vectorised Python function, which only labels outside ASCII need.
Built-in expressions do the rest for every label.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as the slug rule sees it in ASCII text: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators 0x1C-0x1F, and space.
_SPACE = r"\t\n\x0B\f\r\x1C-\x1F "
_DROP = r"[^A-Za-z0-9_" + _SPACE + r"-]"
_RUN = r"[" + _SPACE + r"-]+"
_EDGES = r"^[-_]+|[-_]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii(label: Column | str) -> Column:
    return _col(label).rlike(r"^[\x00-\x7F]*$")


def ascii_slug(label: Column | str) -> Column:
    """Slug of an ASCII label with built-in expressions only."""
    lowered = F.lower(_col(label))
    kept = F.regexp_replace(lowered, _DROP, "")
    dashed = F.regexp_replace(kept, _RUN, "-")
    return F.regexp_replace(dashed, _EDGES, "")


def _ascii_form():
    """Built by a function so that it travels to the executors by value."""
    def fold(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii")

    return F.pandas_udf(fold, "string")


def slug_column(labels: DataFrame, column: str = "label", out: str = "slug") -> DataFrame:
    """Add the slug of ``column``; a null label has a null slug.

    For ASCII labels the Python function is handed null, so little more than a null mask is sent.
    """
    label = F.col(column)
    folded = _ascii_form()(F.when(~is_ascii(label), label))
    return labels.withColumn(out, ascii_slug(F.when(is_ascii(label), label).otherwise(folded)))
