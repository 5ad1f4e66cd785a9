"""Phrases whose words stand together far more often than chance would have it.

The texts are written once as blocks of word numbers. Phrases of one to five words are then counted order
by order, like the apriori method: a phrase can only be frequent if the two phrases one word shorter in it
are, so each pass over the blocks counts just those whose parts passed before, by hashes. Which hashes
are frequent is told by a bitmap of fixed size per order. Hashes only say what to leave out: a last pass
counts the words of every phrase that may be frequent, so a false hit costs a row and is never a wrong result.

The frequent phrases are then streams of counts. Every way of cutting a phrase in two needs the counts of
its left part and of the rest. The cuts are put in order of their left parts and merged in lockstep with
the phrases in that order, then in order of the rest and merged again; the counts of longer phrases are
merged with those that they extend in the same way. All these are sort-merge joins: nothing is looked up in
a hash table, so no table has to fit in memory, and adaptive execution splits the stream of a very common word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfwise.session import cut_lineage

LONGEST = 5
#: Words of a block, which is counted as one.
BLOCK_WORDS = 1_000_000
#: The filter of frequent phrases of a size has 16 bits for each that there can be, and 2 to this power (16 MB)
#: at most. With more phrases than that it filters less, and the result is the same.
FILTER_BITS = 27
HASH_BITS = 40
#: Hashes are counted in ranges, in each of which about this many words fall, and in 2 to the power 8 ranges at
#: least, so that the steps between the hashes of a range fit 32 bits.
RANGE_WORDS = 1 << 21
#: Words whose hashes a task counts before it sends them on.
COUNTED_WORDS = 4_000_000

_STOPS = b".,;:!?\n\x0b\x0c\r"
_ONE_STOP = bytes.maketrans(_STOPS, b"." * len(_STOPS))
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Block:
    """The words of some texts in one language as numbers; 0 stands where a phrase has to end."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {b".": 0}
        self.codes: list[int] = [0]

    def add(self, text: bytes) -> int:
        numbers, before = self.numbers, len(self.codes)
        self.codes += [numbers.setdefault(word, len(numbers))
                       for word in text.lower().translate(_ONE_STOP).replace(b".", b" . ").split()]
        self.codes.append(0)
        return len(self.codes) - before

    def row(self, lang: str) -> pa.RecordBatch:
        codes, compress = np.array(self.codes, np.uint32), zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch({"lang": [lang], "n": [int(np.count_nonzero(codes))], "codes": [compress(codes.tobytes())],
                                "words": [compress(b" ".join(self.numbers))]})


def _read(rows: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, list[bytes]]]:
    """The language, codes and word hashes of each block, and the words that the codes number."""
    expand = zstandard.ZstdDecompressor().decompress
    for lang, codes, words in zip(*rows.columns, strict=True):
        codes, words = np.frombuffer(expand(codes.as_buffer()), np.uint32), expand(words.as_buffer()).split(b" ")
        # The language is part of the hashes, so that phrases of two languages are counted apart.
        seed = xxh3_64_intdigest(lang.as_py().encode())
        hashes = np.array([xxh3_64_intdigest(word, seed) for word in words], np.uint64)
        yield lang.as_py(), codes, hashes[codes], words


def _blocks(docs: DataFrame) -> DataFrame:
    """``lang, n, codes, words``: the texts as numbers, and what each number stands for."""
    enough = BLOCK_WORDS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[str, _Block] = {}
        waiting = 0
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                block = blocks.setdefault(lang, _Block())
                waiting += block.add(text)
                if len(block.codes) >= enough or waiting >= 4 * enough:
                    full = [lang] if len(block.codes) >= enough else list(blocks)
                    waiting -= sum(len(blocks[name].codes) for name in full)
                    yield from (blocks.pop(name).row(name) for name in full)
        yield from (block.row(lang) for lang, block in blocks.items())

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, "lang string, n long, codes binary, words binary")


def _starts(codes: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` words follow each other without a stop."""
    return np.flatnonzero(reduce(np.logical_and, [codes[i:max(0, len(codes) - size + 1 + i)] != 0 for i in range(size)]))


def _mix(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The hash of the phrase at each start, from the hashes of all words."""
    mixed = np.zeros(len(starts), np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[starts + i]) * _STEP
    return mixed


def _passes(mixed: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slots = mixed >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1


def _add_up(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, in order, with the sum of its counts."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    firsts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[firsts], np.add.reduceat(counts[order], firsts)


def _pack(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Ordered hashes as steps from one to the next, and their counts, both byte by byte and compressed."""
    columns = np.stack([np.diff(hashes, prepend=hashes.dtype.type(0)), counts.astype(np.uint64)]).astype("<u4")
    planes = columns.view(np.uint8).reshape(2, -1, 4).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(2, 4, -1)
    steps, counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[..., 0]
    return np.cumsum(steps, dtype=np.uint64), counts.astype(np.int64)


def _hash_counts(blocks: DataFrame, size: int, shorter: Broadcast | None, range_bits: int) -> DataFrame:
    """``range, counts``: the hashes of phrases of ``size`` words, by their upper bits, and how often each occurs.

    Most phrases are rare, and there are nearly as many as words. In order, a hash and its count take some
    three bytes.
    """
    lower = np.uint64(HASH_BITS - range_bits)

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, counts = _add_up(*map(np.concatenate, zip(*parts, strict=True)))
        ranges, firsts = np.unique(hashes >> lower, return_index=True)
        ends = [*firsts[1:], len(hashes)]
        hashes &= (np.uint64(1) << lower) - np.uint64(1)
        return pa.record_batch({"range": ranges.astype(np.int32), "counts": [
            _pack(hashes[a:b], counts[a:b]) for a, b in zip(firsts, ends, strict=True)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, codes, hashes, _ in _read(batch):
                starts = _starts(codes, size)
                for part in (0, 1) if shorter else ():
                    starts = starts[_passes(_mix(hashes, starts + part, size - 1), shorter.value)]
                if len(starts):
                    parts.append(np.unique(_mix(hashes, starts, size) >> np.uint64(64 - HASH_BITS), return_counts=True))
                    held += len(starts)
                if held >= COUNTED_WORDS:
                    yield packed(parts)
                    parts, held = [], 0
        if parts:
            yield packed(parts)

    return blocks.select("lang", "codes", "words").mapInArrow(run, "range int, counts binary")


def _frequent_hashes(blocks: DataFrame, size: int, shorter: Broadcast | None, min_count: int, bits: int,
                     range_bits: int) -> Broadcast:
    """A bitmap, of 2 to the power ``bits``, of the phrases of ``size`` words that may occur ``min_count`` times."""
    def total(rows: pa.Table) -> pa.Table:
        hashes, counts = _add_up(*map(np.concatenate, zip(*map(_unpack, rows["counts"].to_pylist()), strict=True)))
        upper = rows["range"][0].as_py() << (HASH_BITS - range_bits)
        return pa.table({"hash": hashes[counts >= min_count].astype(np.int64) + upper})

    frequent = _hash_counts(blocks, size, shorter, range_bits).groupBy("range").applyInArrow(total, "hash long")
    # Spark puts the bitmap together in pieces of 4 KB, whose number is bounded by its size.
    slot = F.shiftright("hash", HASH_BITS - bits) + 1
    pieces = frequent.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for piece, bits in pieces:
        bitmap[(piece - 1) * len(bits):piece * len(bits)] = np.frombuffer(bits, np.uint8)
    return blocks.sparkSession.sparkContext.broadcast(bitmap)


def _counts(blocks: DataFrame, passed: list[Broadcast]) -> DataFrame:
    """``lang, phrase, size, count`` in each batch of blocks, of the phrases that may be frequent."""
    def count(codes: np.ndarray, hashes: np.ndarray, words: pa.Array, size: int) -> list[pa.Array]:
        starts = _starts(codes, size)
        starts = starts[_passes(_mix(hashes, starts, size), passed[size - 1].value)]
        phrases = codes[starts].astype(np.int64)
        for i in range(1, size):
            phrases = np.unique(phrases, return_inverse=True)[1] * len(words) + codes[starts + i]
        _, first, counts = np.unique(phrases, return_index=True, return_counts=True)
        parts = [words.take(pa.array(codes[starts[first] + i])) for i in range(size)]
        phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
        return [phrase, pa.array(np.full(len(first), size, np.int32)), pa.array(counts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, codes, hashes, words in _read(batch):
                known = pa.array(words, pa.binary()).cast(pa.string())
                for size in range(1, len(passed) + 1):
                    phrase, sizes, counts = count(codes, hashes, known, size)
                    found.append(pa.table({"lang": pa.array([lang] * len(phrase), pa.string()),
                                           "phrase": phrase, "size": sizes, "count": counts}))
            if found:
                keys = ["lang", "phrase", "size"]
                added = pa.concat_tables(found).group_by(keys, use_threads=False).aggregate([("count", "sum")])
                yield from added.select([*keys, "count_sum"]).rename_columns([*keys, "count"]).to_batches()

    return blocks.select("lang", "codes", "words").mapInArrow(run, "lang string, phrase string, size int, count long")


def frequent_phrases(docs: DataFrame, min_count: int, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, count`` of all phrases that occur ``min_count`` times, and ``lang, n``."""
    blocks = cut_lineage(_blocks(docs))
    totals = blocks.groupBy("lang").agg(F.sum("n").alias("n"))
    words = totals.agg(F.sum("n")).first()[0] or 0
    bits = min(FILTER_BITS, max(15, (16 * (words // min_count)).bit_length()))
    range_bits = min(30, max(8, (words // RANGE_WORDS).bit_length()))
    passed: list[Broadcast] = []
    for size in range(1, longest + 1):
        passed.append(_frequent_hashes(blocks, size, passed[-1] if passed else None, min_count, bits, range_bits))
    counts = _counts(blocks, passed).groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))
    return cut_lineage(counts.where(F.col("count") >= min_count)), totals


def _first_words(count: Column) -> Column:
    return F.call_function("substring_index", "phrase", F.lit(" "), count)


def _merge(rows: DataFrame, counts: DataFrame, part: str, name: str) -> DataFrame:
    """Rows in order of their ``part``, merged with the counts in the same order."""
    stream = counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    return rows.join(stream.hint("merge"), ["lang", part])


def attraction() -> Column:
    """1000 a n / (l r), rounded down. Decimals keep products exact that 64 bits don't hold."""
    a, l, r, n = (F.col(name).cast("decimal(19,0)") for name in "alrn")
    return F.call_function("div", a * n * 1000, l * r)


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by how far their words attract each other.

    Returns ``lang, rank, phrase, a, l, r, n, score``. A phrase has 2 to ``longest`` words within a
    sentence part and occurs ``a`` times, ``min_count`` at least. Cut in two, its parts occur ``l`` and ``r``
    times among ``n`` words, and ``score`` is 1000 a n / (l r), rounded down, for the cut that gives the
    lowest. Phrases that occur only within one longer phrase are left out. Equal scores are ranked by
    ``a``, then by the phrase in byte order.

    Texts without a language count as ``und``. Null and empty texts have no words, repeated rows count each
    time, other columns are not looked at, and an empty table gives no rows.
    """
    counts, totals = frequent_phrases(docs, min_count, longest)
    phrases = counts.where("size > 1")
    shorter = [phrases.select("lang", _first_words(side * (F.col("size") - 1)).alias("phrase"), "count") for side in (1, -1)]
    extended = shorter[0].unionByName(shorter[1]).groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    # No longer phrase is more frequent than this one; one as frequent is always around it.
    own = phrases.join(extended.hint("merge"), ["lang", "phrase"], "left").where("longer is null or longer < count")

    cuts = own.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "cut", _first_words(F.col("cut")).alias("left"),
        _first_words(F.col("cut") - F.col("size")).alias("rest"))
    cuts = _merge(_merge(cuts, counts, "left", "l"), counts, "rest", "r").join(totals, "lang")
    scored = cuts.withColumn("score", attraction()).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
            .withColumn("rank", F.row_number().over(ranked).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
