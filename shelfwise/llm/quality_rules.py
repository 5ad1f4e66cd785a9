"""Rule-based quality filtering that runs the rules most likely to settle a document first.

A document is kept when no rule rejects it, so the order of the rules changes only the work. The
cascade measures on a sample how long each rule takes and how often it rejects, then applies the
rules in the order of rejections per second, stopping at the first that rejects.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import map_texts, small_batches, spread_sample

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
SAMPLE_SIZE = 2000
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\uff66-\uff9d\U00020000-\U0003ffff]")


class Text:
    """Counts of one document, each worked out when a rule first asks for it.

    Words are runs of anything but spaces and the ASCII controls 9 to 13, which is how
    ``bytes.split`` cuts. A null text has no words.
    """

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def is_unspaced(self) -> bool:
        """Whether over half the letters are of scripts without spaces between words."""
        letters = "".join(filter(str.isalpha, self.data.decode("utf-8", "replace")))
        return 2 * len(_UNSPACED.findall(letters)) > len(letters)

    @cached_property
    def likely_words(self) -> int:
        """The words, taken to have two characters each where no spaces part them."""
        return self.word_chars // 2 if self.is_unspaced else self.n_words

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by runs of eight words that occur more than once."""
        if self.n_words <= WINDOW:
            return 0
        seen: dict[bytes, int] = {}
        codes = np.array([seen.setdefault(word, len(seen)) for word in self.words], np.int64)
        if len(seen) == len(codes) or not _may_repeat(codes):
            return 0
        # Number the runs of 2, 4 and 8 words; equal numbers mean equal runs.
        size = 1
        while size < WINDOW:
            pairs = codes[:-size] * (int(codes.max()) + 1) + codes[size:]
            codes = np.unique(pairs, return_inverse=True)[1]
            size *= 2
        starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
        change = np.zeros(self.n_words + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
        return int((np.cumsum(change) > 0).sum())

    @cached_property
    def n_upper(self) -> int:
        return len(self.data) - len(self.data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def _may_repeat(codes: np.ndarray) -> bool:
    """False only if all runs of eight words differ; one sort of 64-bit hashes tells."""
    hashes = np.zeros(len(codes) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(hashes)].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def too_short(text: Text) -> bool:
    return text.n_words < 20


def few_words(text: Text) -> bool:
    """As :func:`too_short`, but fair to scripts that put no spaces between words."""
    return text.n_words < 20 and text.likely_words < 20


def repeats_passages(text: Text) -> bool:
    return 100 * text.n_repeat_words > 30 * text.n_words


def many_symbols(text: Text) -> bool:
    return 10 * text.n_symbols > text.n_words and 10 * text.n_symbols > text.likely_words


def repeats_lines(text: Text) -> bool:
    return 2 * text.n_dup_lines > len(text.lines)


def stutters(text: Text) -> bool:
    """Over three in ten words only repeat the word before them."""
    return 10 * sum(map(eq, text.words, text.words[1:])) > 3 * text.n_words


def odd_word_length(text: Text) -> bool:
    """Under 2 characters a word, or over 12 in scripts that put spaces between words."""
    return text.word_chars < 2 * text.n_words or (
        text.word_chars > 12 * text.n_words and not text.is_unspaced)


def mostly_capitals(text: Text) -> bool:
    return 2 * text.n_upper > len(text.data)


BASE_RULES = (too_short, repeats_passages)
DEFAULT_RULES = (*BASE_RULES, many_symbols, repeats_lines, stutters, odd_word_length,
                 mostly_capitals)
#: For filtering a corpus in any script.
CORPUS_RULES = (few_words, *DEFAULT_RULES[1:])

Rule = Callable[[Text], bool]


def _measure(rules: tuple[Rule, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for data in batch["text"]:
            for number, rule in enumerate(rules):
                text = Text(data)  # anew, so that a rule pays for all the counts it needs
                start = time.perf_counter()
                rejected = rule(text)
                rows.append((number, time.perf_counter() - start, float(rejected)))
        yield pd.DataFrame(rows, columns=["rule", "seconds", "rejected"])


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                sample_size: int = SAMPLE_SIZE) -> tuple[Rule, ...]:
    """The rules by falling rejections per second on a sample of about ``sample_size`` documents."""
    sample = spread_sample(docs.select("doc_id", F.col("text").cast("binary").alias("text")),
                           sample_size)
    measured = (sample.select("text")
                .mapInPandas(partial(_measure, rules), "rule int, seconds double, rejected double")
                .groupBy("rule").agg(F.avg("seconds").alias("cost"), F.avg("rejected").alias("share"))
                .collect())  # one row per rule
    gain = {row["rule"]: row["share"] / max(row["cost"], 1e-9) for row in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = CORPUS_RULES,
              sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    Null and empty texts have no words and fall to ``few_words``. Whole texts are read, repeated rows
    are judged alike, and an empty table stays empty.
    """
    ordered = order_rules(docs, rules, sample_size)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([not _rejected(data, ordered) for data in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _rejected(data: bytes | None, ordered: tuple[Rule, ...]) -> bool:
    text = Text(data)
    return any(rule(text) for rule in ordered)


def _describe(ordered: tuple[Rule, ...]) -> Callable[[bytes | None], tuple]:
    def describe(data: bytes | None) -> tuple:
        text = Text(data)
        failed = any(rule(text) for rule in BASE_RULES)
        return (text.n_words, text.word_chars, text.n_symbols, text.n_dup_lines,
                text.n_repeat_words, failed, not failed and not any(rule(text) for rule in ordered))
    return describe


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                   sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Per document its word, symbol and repetition counts, and whether the rules keep it.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept``. ``base_failed`` covers the length and passage rules, which the counts already settle;
    only the remaining rules are left to the cascade. Null and empty texts have no words. Repeated rows
    are judged alike, and an empty table gives no rows.
    """
    ordered = tuple(rule for rule in order_rules(docs, rules, sample_size)
                    if rule not in BASE_RULES)
    return map_texts(
        docs, partial(_describe, ordered),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean", binary=True)
