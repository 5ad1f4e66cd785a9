"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords: runs of three and four bytes within
words, hashed to a fixed number of rows. A linear layer turns the average into one score per
language. Both are trained together by stochastic gradient descent. The layer is linear, so for
prediction each row's embedding is multiplied out once, and a text costs one table lookup per
subword.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import map_texts

BUCKET_BITS = 15
DIMENSIONS = 12
#: Training documents per language, at most; they are spread over the whole table.
SAMPLE_PER_LANGUAGE = 1000
#: Share of accepted predictions that must be right where the rejection threshold is set.
ACCEPTED_PRECISION = 0.99
_CHUNK = 1 << 20

# Everything in ASCII but letters ends a word; bytes of other letters stay as they are.
_LETTERS = bytes(byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)).lower()


def subwords(text: str) -> Iterator[np.ndarray]:
    """Rows of the text's subwords, in chunks, so that a long text needs little memory."""
    data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)
    for at in range(0, len(data), _CHUNK):
        part = data[at:at + _CHUNK + 3].astype(np.uint32)
        for size, factor in ((3, 2654435761), (4, 2246822519)):
            count = min(_CHUNK, len(part) - size + 1)
            if count < 1:
                continue
            runs, inside = part[:count], np.ones(count, bool)
            for i in range(1, size):
                runs = runs << 8 | part[i:i + count]
                if i < size - 1:
                    inside &= part[i:i + count] != 32
            yield runs[inside] * np.uint32(factor) >> np.uint32(32 - BUCKET_BITS)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has a row of language scores per subword; ``threshold`` parts sure from unsure."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def scores(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for rows in subwords(text):
            # Counting first needs one multiplication per row instead of one lookup per subword.
            total += np.bincount(rows, minlength=len(self.table)) @ self.table
            count += len(rows)
        return total / max(count, 1) + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        powers = np.exp((scores - scores.max(axis=-1, keepdims=True)) / self.temperature)
        return powers / powers.sum(axis=-1, keepdims=True)


def _count_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, shares = [], []
        for text in batch["text"]:
            counts = sum((np.bincount(part, minlength=1 << BUCKET_BITS) for part in subwords(text)), 0)
            used = np.flatnonzero(counts)
            rows.append(used)
            shares.append(counts[used] / max(counts.sum(), 1))
        yield pd.DataFrame({"lang": batch["lang"], "rows": rows, "shares": shares})


def training_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """Subword shares of about ``per_language`` documents of each language of ``docs``.

    Languages are a small vocabulary. Documents without a language or a letter teach nothing.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame(columns=["lang", "rows", "shares"])
    slots = 1 << 30
    limits = F.create_map(*[F.lit(value) for lang, count in counts.items()
                            for value in (lang, min(slots, per_language * slots // count))])
    chosen = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(slots)) < limits[F.col("lang")]
    sample = known.where(chosen).mapInPandas(
        _count_rows, "lang string, rows array<int>, shares array<double>").toPandas()
    sample = sample[sample["rows"].map(len) > 0]
    # The order in which Spark returns rows must not change the model.
    return sample.sort_values(["lang", "rows"], key=lambda column: column.map(str),
                              ignore_index=True)


def train(sample: pd.DataFrame, epochs: int = 8, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Fit the embeddings and the softmax, then calibrate on a fifth of the sample."""
    languages = sorted(sample["lang"].unique())
    goals = np.array([languages.index(lang) for lang in sample["lang"]], int)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(sample))
    checks, learned = order[:len(order) // 5], order[len(order) // 5:]
    rows, shares = [np.asarray(x, int) for x in sample["rows"]], [np.asarray(x, float) for x in sample["shares"]]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            average = shares[i] @ embeddings[rows[i]]
            scores = average @ weights + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[goals[i]] -= 1
            to_average = weights @ error
            weights -= 0.1 * step * np.outer(average, error)
            bias -= 0.01 * step * error
            embeddings[rows[i]] -= step * shares[i][:, None] * to_average
    model = LanguageModel(languages, embeddings @ weights, bias)
    return _calibrate(model, [rows[i] for i in checks], [shares[i] for i in checks], goals[checks])


def _calibrate(model: LanguageModel, rows: list, shares: list, goals: np.ndarray) -> LanguageModel:
    """Choose the temperature of least log loss, then the lowest threshold that is precise enough."""
    if not len(goals):
        return model
    scores = np.array([s @ model.table[r] + model.bias for r, s in zip(rows, shares, strict=True)])

    def loss(temperature: float) -> float:
        right = replace(model, temperature=temperature).probabilities(scores)[np.arange(len(goals)), goals]
        return float(-np.log(np.maximum(right, 1e-12)).mean())

    best = min(np.geomspace(0.05, 5, 25), key=loss)
    model = replace(model, temperature=float(best))
    found = model.probabilities(scores)
    sure = found.max(axis=1)
    order = np.argsort(-sure, kind="stable")
    precision = np.cumsum(found.argmax(axis=1)[order] == goals[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(precision >= ACCEPTED_PRECISION)
    threshold = float(sure[order[enough[-1]]]) if len(enough) else 1.0
    return replace(model, threshold=threshold)


def _worker(shipped) -> Callable[[str | None], tuple]:
    model = shipped.value

    def predict(text: str | None) -> tuple:
        if not model.languages or not has_letter(text):
            return "und", 0.0, False
        chances = model.probabilities(model.scores(text))
        best = int(chances.argmax())
        return model.languages[best], float(chances[best]), bool(chances[best] >= model.threshold)
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every document, from its whole text alone.

    ``accepted`` is false where the calibrated score is too low to trust. Null texts and texts
    without a letter are ``und`` with score 0. The model is a fixed number of rows per language.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, partial(_worker, shipped), "lang_pred string, score double, accepted boolean")
