"""Alignment of two tokenizers: which of their tokens cover the same bytes, and how often.

Both tokenizers spell a text in full, so each token ends at a byte of it. Where tokens of both end at
the same byte, the text can be cut into groups that mean the same in both vocabularies. Between two
neighbouring ends of either kind lies exactly one token of each, so the ends of both, merged, are the
list of all overlaps ("links").

The work is done on Arrow columns, a chunk of documents at a time: token lists are flattened with their
parent documents, byte lengths are summed up within each document, and a hash join on document and end
merges the two sides. Each chunk counts the documents of its own id pairs; Spark adds these partial
counts up and hands every chunk the totals of its own pairs only, so no task needs them all.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokens import Encoder, ship_tokenizer
from shelfwise.session import cut_lineage

#: A chunk is closed with the document that takes it to this many characters.
CHUNK_CHARS = 1_000_000

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteEncoder(Encoder):
    """Byte-level BPE in which the spelling of a special token is ordinary text."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.tokenizer.encode_special_tokens = True
        self.added = []
        byte_of = {chr(letter): byte for byte, letter in self.letters.items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.spelled = _by_id({
            at: bytes(map(byte_of.__getitem__, entry)) if set(entry) <= byte_of.keys() else entry.encode()
            for entry, at in vocabulary.items()})


class PieceEncoder:
    """A sentencepiece model, which puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelled = _by_id({
            i: bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)})

    def encode(self, text: str) -> bytes:
        return np.array(self.model.encode(text, num_threads=1), "<u4").tobytes()


def _by_id(spellings: dict[int, bytes]) -> pa.Array:
    return pa.array([spellings.get(i, b"") for i in range(max(spellings) + 1)], pa.large_binary())


@lru_cache(maxsize=1)
def _encoders(definition: str, model: bytes) -> tuple[ByteEncoder, PieceEncoder, pa.Array]:
    """Both encoders of this Python process, and all ids in decimal before each of three marks."""
    first, second = ByteEncoder(definition), PieceEncoder(model)
    size = max(len(first.spelled), len(second.spelled))
    decimals = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())
    return first, second, decimals


def _lists(parts: list[bytes]) -> pa.LargeListArray:
    ends = np.cumsum([0, *map(len, parts)]) // 4
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<u4").astype(np.int64)))


def _slices(values: pa.Array, lists: np.ndarray) -> Iterator[memoryview]:
    """The joined values of each list, given the offsets of the lists."""
    offsets = np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)[lists]
    data = memoryview(values.buffers()[2] or b"").cast("B")  # pyarrow gives signed bytes
    return (data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def _spells(lists: pa.LargeListArray, spelled: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens of each list, joined, are the text."""
    joined = spelled.take(lists.flatten())
    return np.array([part == text for part, text in zip(_slices(joined, lists.offsets.to_numpy()), texts, strict=True)], bool)


def _ends(lists: pa.LargeListArray, spelled: pa.Array, name: str) -> pa.Table:
    """``doc, end`` and the position of every token: a cumulative sum that starts anew in each list."""
    tokens, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
    sums = np.concatenate([[0], pc.cumulative_sum(pc.binary_length(spelled).take(tokens)).to_numpy()])
    begins = pa.array(sums[lists.offsets.to_numpy()[:-1]])
    return pa.table({"doc": doc, "end": pc.subtract(pa.array(sums[1:]), begins.take(doc)),
                     name: pa.array(np.arange(len(tokens)))})


def link_tokens(first: pa.LargeListArray, second: pa.LargeListArray, spelled: tuple[pa.Array, pa.Array]) -> pa.Table:
    """``doc, a, b, cut``: positions of each two tokens that overlap, in order, and whether both end there."""
    a, b = (_ends(lists, table, name) for lists, table, name in zip((first, second), spelled, "ab", strict=True))
    merged = a.join(b, ["doc", "end"], join_type="full outer", use_threads=False).combine_chunks()
    merged = merged.take(pc.sort_indices(merged, [("doc", "ascending"), ("end", "ascending")]))
    cut = pc.and_(pc.is_valid(merged["a"]), pc.is_valid(merged["b"]))
    return pa.table({"doc": merged["doc"], "a": pc.fill_null_backward(merged["a"]),
                     "b": pc.fill_null_backward(merged["b"]), "cut": cut})


def _digests(first: pa.LargeListArray, second: pa.LargeListArray, links: pa.Table, decimals: pa.Array) -> list[str]:
    """The SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    cuts = links.filter(links["cut"])
    size, written = len(decimals) // 3, np.empty(len(first.values) + len(second.values), np.int64)
    stops = [np.concatenate([[0], cuts[side].to_numpy() + 1]) for side in "ab"]
    counts = [np.diff(stop) for stop in stops]
    # A group's tokens of the first kind follow all earlier groups, those of the second come after them.
    for lists, stop, count, before, mark in ((first, stops[0], counts[0], stops[1][:-1], 1),
                                             (second, stops[1], counts[1], stops[0][1:], 2)):
        ids = lists.flatten().to_numpy().copy()
        ids[stop[1:] - 1] += mark * size
        written[np.arange(len(ids)) + np.repeat(before, count)] = ids
    joined = decimals.take(pa.array(written))
    return [hashlib.sha256(part[:-1]).hexdigest()
            for part in _slices(joined, first.offsets.to_numpy() + second.offsets.to_numpy())]


def _align(texts: list[str | None], encoders: tuple) -> tuple[dict[str, np.ndarray | list], pa.Table]:
    """Counts and digest of each text, and ``doc, pair, times`` for its different linked ids."""
    first, second, decimals = encoders
    full = [f" {text}".encode() if text else b"" for text in texts]
    a = _lists([first.encode(f" {text}") if text else b"" for text in texts])
    b = _lists([second.encode(text) if text else b"" for text in texts])
    spelled = (first.spelled, second.spelled)
    whole = np.flatnonzero(_spells(a, spelled[0], full) & _spells(b, spelled[1], full) & np.array([bool(t) for t in full], bool))
    a, b = (lists.take(pa.array(whole)) for lists in (a, b))
    links = link_tokens(a, b, spelled)
    doc = links["doc"].to_numpy()
    found = {name: np.zeros(len(texts), np.int64) for name in _COUNTS}
    for name, values in zip(_COUNTS, (np.diff(a.offsets), np.diff(b.offsets), np.bincount(doc[links["cut"].to_numpy()], minlength=len(whole)),
                                      np.bincount(doc, minlength=len(whole))), strict=True):
        found[name][whole] = values
    digests = np.full(len(texts), "", object)
    digests[whole] = _digests(a, b, links, decimals)
    ids = [lists.flatten().take(links[side].combine_chunks()) for lists, side in ((a, "a"), (b, "b"))]
    pairs = pa.table({"doc": pa.array(whole[doc]), "pair": pc.bit_wise_or(pc.shift_left(ids[0], 32), ids[1])})
    return found | {"groups_sha256": list(digests)}, pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])


def _chunks(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[pa.Array, list[str | None]]]:
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        starts = np.flatnonzero(np.diff(sizes // chars, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield batch.column(0)[start:stop], batch.column(1)[start:stop].to_pylist()


def _count_links(shipped: Callable[[], tuple], chars: int) -> Callable:
    """Rows of documents and, after those of a chunk, one with its pairs and their numbers of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*shipped())
        first = TaskContext.get().partitionId() << 32
        for chunk, (doc_ids, texts) in enumerate(_chunks(batches, chars), first):
            found, used = _align(texts, encoders)
            used = used.take(pc.sort_indices(used["doc"])).combine_chunks()
            counted = used.group_by("pair", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            codes = pc.index_in(used["pair"].combine_chunks(), counted["pair"].combine_chunks())
            ends = np.searchsorted(used["doc"].to_numpy(), np.arange(len(texts) + 1))
            yield _rows(chunk, doc_ids, found, _split(codes, ends), _split(used["count_all"], ends), None)
            everything = [0, len(counted)]
            yield _rows(chunk, pa.nulls(1, doc_ids.type), {}, None, _split(counted["count_all"], everything),
                        _split(counted["pair"], everything))
    return run


def _split(values: pa.Array | pa.ChunkedArray, ends: np.ndarray | list[int]) -> pa.ListArray:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _rows(chunk: int, doc_ids: pa.Array, found: dict, codes: pa.ListArray | None, times: pa.ListArray,
          pairs: pa.ListArray | None) -> pa.RecordBatch:
    size = len(doc_ids)
    columns = {"chunk": pa.array([chunk] * size, pa.int64()), "doc_id": doc_ids}
    columns |= {name: pa.array(found[name]) if found else pa.nulls(size, pa.int64()) for name in _COUNTS}
    columns["groups_sha256"] = pa.array(found.get("groups_sha256", [None] * size), pa.string())
    columns["codes"] = pa.nulls(size, pa.list_(pa.int32())) if codes is None else codes
    columns["times"] = times.cast(pa.list_(pa.int32()))
    columns["pairs"] = pa.nulls(size, pa.list_(pa.int64())) if pairs is None else pairs
    return pa.record_batch(columns)


def _add_up(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Each document's links, weighed by the totals of their pairs."""
    docs = docs.combine_chunks()
    total, best = np.zeros((2, len(totals)), np.int64)
    total[totals["code"].to_numpy()] = totals["total"].to_numpy()
    best[totals["code"].to_numpy()] = totals["is_best"].to_numpy()
    codes = docs["codes"].combine_chunks()
    parents, code = pc.list_parent_indices(codes).to_numpy(), codes.flatten().to_numpy()
    times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    sums = []
    for weights in (best, total):
        added = np.zeros(len(docs), np.int64)
        np.add.at(added, parents, times * weights[code])
        sums.append(pa.array(added))
    kept = docs.drop_columns(["chunk", "codes", "times"])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1])


def _read(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_tokenizers(docs: DataFrame, byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, one row per row of ``docs``.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum``. An id pair's count
    is the number of documents in which the two are linked anywhere. ``count_sum`` adds up the counts
    of a document's links; ``n_best`` is the number of links whose count no other pair of the same first
    id exceeds. Null and empty texts, and those that a tokenizer can't spell exactly, have zeros and an
    empty digest. Repeated rows count as documents of their own; an empty table gives none. A text is
    never cut, so a task needs memory in proportion to its longest one.

    ``byte_tokenizer`` is a byte-level BPE file and ``piece_model`` a sentencepiece model; they default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    spark: SparkSession = docs.sparkSession
    definition = ship_tokenizer(spark, byte_tokenizer)
    model = spark.sparkContext.broadcast(_read(piece_model, "piece_bpe_32k.model"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in _COUNTS) + ", groups_sha256 string"
    rows = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        _count_links(lambda: (definition.value, model.value), CHUNK_CHARS),
        f"chunk long, {fields}, codes array<int>, times array<int>, pairs array<long>"))
    counts = rows.where("pairs is not null").select(
        "chunk", F.posexplode(F.arrays_zip("pairs", "times")).alias("code", "of")).select(
        "chunk", "code", "of.pairs", "of.times")
    totals = counts.groupBy("pairs").agg(F.sum("times").alias("total"))
    first_id = F.shiftright("pairs", 32)
    highest = totals.groupBy(first_id.alias("id")).agg(F.max("total").alias("highest"))
    totals = totals.withColumn("id", first_id).join(highest, "id").select(
        "pairs", "total", (F.col("total") == F.col("highest")).alias("is_best"))
    totals = counts.join(totals, "pairs").select(F.col("chunk").alias("part"), "code", "total", "is_best")
    documents = rows.where("pairs is null").drop("pairs")
    return documents.groupBy("chunk").cogroup(totals.groupBy("part")).applyInArrow(
        _add_up, f"{fields}, n_best long, count_sum long")

