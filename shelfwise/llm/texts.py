"""Helpers shared by the operators that read whole document texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary()}


def arrow_fields(ddl: str) -> list[pa.Field]:
    """Arrow fields for a plain ``name type, name type`` schema."""
    return [pa.field(name, _TYPES[kind]) for name, kind in (part.split() for part in ddl.split(","))]


def to_batch(rows: list[tuple], fields: list[pa.Field]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    arrays = [pa.array(column, field.type) for column, field in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))


def map_texts(docs: DataFrame, worker: Callable[[], Callable], schema: str,
              binary: bool = False, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and those of ``schema``, computed from each whole text.

    ``worker`` is called once per task and returns the function that turns one text (``None``
    when null, UTF-8 bytes when ``binary``) into a tuple of column values. Only the kept columns
    and ``text`` leave the scan, so other columns may have any name. Nothing is shuffled.
    """
    kept = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    text = F.col("text").cast("binary" if binary else "string").alias("text")
    fields = arrow_fields(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = worker()
        for batch in batches:
            found = to_batch([describe(value) for value in batch.column(len(keep)).to_pylist()], fields)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *found.columns],
                schema=pa.schema([*list(batch.schema)[:-1], *fields]))

    return docs.select(*keep, text).mapInArrow(run, f"{kept}, {schema}")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows, a few at a time, so that only few texts are held as Python objects besides.

    Python workers serve one stage after another. The memory that this one no longer needs is given back
    at its end.
    """
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()


def number_rows(docs: DataFrame) -> DataFrame:
    """``row, doc``: a number for each row of ``docs``, and all its columns as one struct.

    Repeated rows and rows without an id can be told apart by it, and no column name clashes. The
    table is written once, so that the numbers stay if a task is run again.
    """
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def held_out() -> Column:
    """Whether a document is kept out of training: a fixed third, chosen by a hash of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def spread_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows (all, if fewer), spread over the table and equal in every run."""
    total = rows.count()
    if total <= size:
        return rows
    slots = 1 << 30
    # The constant keeps the choice independent of other hashes of the same key.
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(slots)) < size * slots // total)
