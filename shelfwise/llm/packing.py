"""Packing of token sequences for training, balanced by what each sequence costs to attend over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfwise.llm.texts import arrow_fields, to_batch
from shelfwise.llm.tokens import encoder, ship_tokenizer

END_ID = b"\0\0\0\0"
#: Sequences that are filled together. More balance better and take more time per document.
GROUP = 256

_PIECE = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def attention_cost(length: int, context: int) -> float:
    """Relative work for one piece: linear layers, plus attention within the piece."""
    return length + length * length / context


class Packer:
    """Fills sequences of ``size`` tokens with pieces of documents, without padding.

    Documents of a full sequence or more give up whole sequences first. What remains waits until
    it fills ``GROUP`` sequences. Then the longest remainder goes first, always to the sequence of
    lowest cost that has room for it; one that fits nowhere is cut at the end of the cheapest
    sequence with room. What is left over waits for the next group. :meth:`close` cuts the last,
    unfilled sequence at powers of two, which need no padding either.
    """

    def __init__(self, size: int, first_id: int):
        self.size = size
        self.next_id = first_id
        self.waiting: list[tuple] = []
        self.waiting_tokens = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self._place((doc_id, start, self.size, ids, total), self.size, self.next_id, 0)
            self.next_id += 1
        if whole < total:
            self.waiting.append((doc_id, whole, total - whole, ids[4 * whole:], total))
            self.waiting_tokens += total - whole
        if self.waiting_tokens >= GROUP * self.size:
            self._fill([self.size] * GROUP)

    def close(self) -> None:
        full, rest = divmod(self.waiting_tokens, self.size)
        powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self._fill([self.size] * full + powers)

    def _place(self, piece: tuple, length: int, sequence_id: int, offset: int) -> None:
        doc_id, start, available, ids, total = piece
        # ``ids`` ends with the document; ``start`` counts from the document's beginning.
        at = len(ids) - 4 * (total - start)
        self.pieces.append((doc_id, start, length, ids[at:at + 4 * length], total, sequence_id, offset))

    def _fill(self, sizes: list[int]) -> None:
        if not sizes:
            return
        room, cost = np.array(sizes), np.zeros(len(sizes))
        used, left = [0] * len(sizes), []
        unfilled = sum(sizes)
        for piece in sorted(self.waiting, key=lambda piece: -piece[2]):
            while piece[2] and unfilled:
                fits = room >= piece[2]
                at = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
                length = min(piece[2], int(room[at]))
                self._place(piece, length, self.next_id + at, used[at])
                room[at] -= length
                used[at] += length
                unfilled -= length
                cost[at] += attention_cost(length, self.size)
                piece = (piece[0], piece[1] + length, piece[2] - length, *piece[3:])
            if piece[2]:
                left.append(piece)
        self.next_id += len(sizes)
        self.waiting, self.waiting_tokens = left, sum(piece[2] for piece in left)


def pack_documents(docs: DataFrame, size: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents and pack their tokens into sequences of at most ``size`` tokens.

    Every document (null text: empty) is its token ids and then the end id 0. Returns one row per
    piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``, where ``ids`` holds the
    piece as little-endian unsigned 32-bit integers, ``start`` counts the document's tokens before
    it and ``offset`` its place in the sequence. Each partition is packed on its own, in one pass
    and without a shuffle; all its sequences are full but those that are a power of two long.
    Repeated rows are packed each for itself.
    """
    definition = ship_tokenizer(docs.sparkSession, tokenizer)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 36)
        encode = encoder(definition.value).encode
        fields = None
        for batch in batches:
            fields = fields or [batch.schema.field(0), *arrow_fields(_PIECE)]
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                packer.add(doc_id, encode(text) + END_ID)
                if len(packer.pieces) >= 4096:
                    yield to_batch(packer.pieces, fields)
                    packer.pieces = []
        if fields:
            packer.close()
            yield to_batch(packer.pieces, fields)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {_PIECE}")
