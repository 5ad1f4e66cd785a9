"""Token ids of a corpus as compact files: bit-plane shuffled blocks, compressed plane by plane.

Token ids are small numbers, so the upper bytes of neighbouring ids look alike. A block of ids is
turned on its side: all lowest bytes first, then all second bytes, and so on (or bit by bit). Each
of these planes is compressed by itself with zstandard.

The files are a Parquet table with one row per chunk of whole documents:

``shard``, ``start``: the writing task, in document order, and the shard's ids before the chunk;
``doc_ids``, ``doc_tokens``: the chunk's documents and their numbers of ids;
``data``: the blocks, after an index of where each block begins, so that a range of ids can be
read without decoding the others.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.packing import END_ID
from shelfwise.llm.tokens import encoder, ship_tokenizer

BLOCK_IDS = 1 << 16
#: A chunk is closed with the document that takes it to this many ids.
CHUNK_IDS = 1 << 20

_HEAD = struct.Struct("<IIII")  # ids, ids per block, planes per block, blocks


def _to_planes(ids: np.ndarray, by_bit: bool) -> np.ndarray:
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if by_bit:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        return np.packbits(columns.T, axis=1, bitorder="little")
    return columns.T


def _from_planes(planes: np.ndarray, count: int) -> np.ndarray:
    if len(planes) == 32:
        bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        planes = np.packbits(bits.T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def pack_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS, by_bit: bool = False) -> bytes:
    """Encode ids as an index and compressed planes; :func:`unpack_ids` is the way back."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = [ids[at:at + block_ids] for at in range(0, len(ids), block_ids)]
    planes = [compress(plane.tobytes()) for block in blocks for plane in _to_planes(block, by_bit)]
    sizes = np.array([len(plane) for plane in planes], "<u4")
    head = _HEAD.pack(len(ids), block_ids, 32 if by_bit else 4, len(blocks))
    return b"".join([head, sizes.tobytes(), *planes])


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, decoding only the blocks that hold them."""
    count, block_ids, n_planes, n_blocks = _HEAD.unpack_from(data)
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.empty(0, "<u4")
    sizes = np.frombuffer(data, "<u4", n_planes * n_blocks, _HEAD.size).astype(np.int64)
    begins = _HEAD.size + sizes.size * 4 + np.concatenate([[0], np.cumsum(sizes)])
    decompress = zstandard.ZstdDecompressor().decompress
    first, last = start // block_ids, (stop - 1) // block_ids
    found = []
    for block in range(first, last + 1):
        planes = [np.frombuffer(decompress(data[begins[i]:begins[i + 1]]), np.uint8)
                  for i in range(block * n_planes, (block + 1) * n_planes)]
        found.append(_from_planes(np.stack(planes), min(block_ids, count - block * block_ids)))
    return np.concatenate(found)[start - first * block_ids:stop - first * block_ids]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode all documents and write their ids to ``folder`` in ascending order of ``doc_id``.

    Every document (null text: empty) is its token ids and then the end id 0. The documents are
    range-partitioned by id before they are encoded, so each is encoded once, and shards follow
    each other in id order; rows without an id come first. Different texts under one id, or without any,
    are spread over several tasks and follow each other in no set order. Whole texts are encoded, repeated
    rows each count, and an empty table gives no rows. A task that is lost is run again and replaces its own file.
    """
    definition = ship_tokenizer(docs.sparkSession, tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        encode_all = encoder(definition.value).encode_all
        doc_ids, parts, waiting = [], [], 0

        def chunk(kind: pa.DataType) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            counts = [len(part) // 4 for part in parts]
            return pa.record_batch({
                "shard": pa.array([shard], pa.int32()), "start": [start], "n_ids": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(kind)),
                "doc_tokens": pa.array([counts], pa.list_(pa.int64())), "data": [pack_ids(ids)]})

        for batch in batches:
            kind = batch.column(0).type
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(batch.column(1)), strict=True):
                doc_ids.append(doc_id)
                parts.append(ids + END_ID)
                waiting += len(parts[-1]) // 4
                if waiting >= CHUNK_IDS:
                    yield chunk(kind)
                    start += waiting
                    doc_ids, parts, waiting = [], [], 0
        if parts:
            yield chunk(kind)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, f"shard int, start long, n_ids long, doc_ids array<{id_type}>, "
                            "doc_tokens array<long>, data binary").write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Chunks hold whole documents, so they are
    decoded where they are read. Only the sizes of the shards, one row per writing task, are summed
    up and sent to all tasks.
    """
    chunks = spark.read.parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before")))
    placed = chunks.join(F.broadcast(shards), "shard").select(
        (F.col("start") + F.col("before")).alias("start"), "doc_ids", "doc_tokens", "data")
    id_type = chunks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, doc_tokens, packed in zip(*batch.columns, strict=True):
                counts = doc_tokens.values.to_numpy()
                ends = np.cumsum(counts)
                starts = ends - counts
                data = unpack_ids(packed.as_py()).tobytes()
                ids = [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch({"doc_id": doc_ids.values, "start": start.as_py() + starts,
                                       "ids": pa.array(ids, pa.binary())})

    return placed.mapInArrow(run, f"doc_id {id_type}, start long, ids binary")
