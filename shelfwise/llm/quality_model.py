"""A quality classifier that can be read: a generalised additive model with pairwise terms.

The log odds of a good document are a sum of lookups: one table per feature and one per chosen
pair of features. The tables are learned by cyclic boosting. In turn, each feature gets a small
tree fitted to what the others leave unexplained, and the tree is added to the feature's table.
Scoring a document takes a few additions, whatever the number of trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.quality_rules import Text
from shelfwise.llm.texts import spread_sample

#: Labelled documents used for training, about and at most that many.
SAMPLE_SIZE = 10_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6

FEATURES = ("words", "word_length", "symbols", "marks", "capitals", "digits", "other_letters",
            "distinct_words", "repeated_words", "repeated_lines", "words_per_line")


def describe(data: bytes | None) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``; an empty text is all zero."""
    text = Text(data)
    if not text.n_words:
        return (0.0,) * len(FEATURES)
    size, count = len(text.data), text.n_words

    def share(characters: bytes) -> float:
        return (size - len(text.data.translate(None, characters))) / size

    return (np.log1p(count), text.word_chars / count, text.n_symbols / count, share(b"!?;:()[]{}=/\\"),
            text.n_upper / size, share(b"0123456789"), share(bytes(range(128, 256))),
            len(set(text.words)) / count, text.n_repeat_words / count,
            text.n_dup_lines / len(text.lines), count / len(text.lines))


@dataclass
class QualityModel:
    """``edges`` cut each feature into bins; ``pair_edges`` into fewer ones for the pairs."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins, coarse = _bins(features, self.edges), _bins(features, self.pair_edges)
        total = np.full(len(features), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[i]]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(features), -30, 30)))


def _edges(values: np.ndarray, count: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, count) / count))


def _bins(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(cuts, features[:, i], side="left") for i, cuts in enumerate(edges)]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _small_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values, per bin, of a tree with up to three leaves, fitted to the bins' sums."""
    values = np.zeros(len(gradient))
    parts = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None, 0)
        for part in parts:
            g, w = np.cumsum(gradient[slice(*part)]), np.cumsum(weight[slice(*part)])
            left, right = g[:-1], g[-1] - g[:-1]
            gain = left * _leaf(left, w[:-1]) + right * _leaf(right, w[-1] - w[:-1]) - g[-1] * _leaf(g[-1], w[-1])
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), part, part[0] + int(gain.argmax()) + 1)
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    for part in parts:
        values[slice(*part)] = _leaf(gradient[slice(*part)].sum(), weight[slice(*part)].sum())
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain and values of the best cut of a grid into four parts."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    best, values = 0.0, np.zeros(gradient.shape)
    for i in range(1, gradient.shape[0]):
        for j in range(1, gradient.shape[1]):
            sums = [(x[i, j], x[i, -1] - x[i, j], x[-1, j] - x[i, j], x[-1, -1] - x[i, -1] - x[-1, j] + x[i, j])
                    for x in (g, w)]
            leaves = _leaf(*map(np.array, sums))
            gain = float(np.array(sums[0]) @ leaves)
            if gain > best:
                best = gain
                values = np.zeros(gradient.shape)
                values[:i, :j], values[:i, j:], values[i:, :j], values[i:, j:] = leaves
    return best, values


def train(features: np.ndarray, labels: np.ndarray, rounds: int = 120, pair_rounds: int = 30,
          rate: float = 0.15) -> QualityModel:
    """Learn the tables from 0/1 labels. With no rows or one class, the model is a constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    count = features.shape[1]
    edges = [_edges(features[:, i], BINS) if len(labels) else np.empty(0) for i in range(count)]
    coarse = [_edges(features[:, i], PAIR_BINS) if len(labels) else np.empty(0) for i in range(count)]
    model = QualityModel(edges, coarse, float(np.log(share / (1 - share))),
                         [np.zeros(len(cuts) + 1) for cuts in edges])
    if len(np.unique(labels)) < 2:
        return model
    total = np.full(len(labels), model.start)

    def left_over() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    bins = _bins(features, edges)
    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            gradient, weight = left_over()
            tree = rate * _small_tree(np.bincount(bins[i], gradient, len(table)),
                                      np.bincount(bins[i], weight, len(table)))
            table += tree
            total += tree[bins[i]]

    grid = _bins(features, coarse)

    def fit_pair(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        cells = grid[i] * shape[1] + grid[j]
        return _pair_tree(*(np.bincount(cells, x, shape[0] * shape[1]).reshape(shape) for x in left_over()))

    gains = {pair: fit_pair(*pair)[0] for pair in combinations(range(count), 2)}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {(i, j): np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1)) for i, j in chosen}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            tree = rate * fit_pair(i, j)[1]
            table += tree
            total += tree[grid[i], grid[j]]
    return model


def _describe_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype(str), "label": batch["label"],
                            "features": [describe(data) for data in batch["text"]]})


def train_on(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> QualityModel:
    """Learn from about ``sample_size`` rows of ``labels(doc_id, label)`` and their documents.

    The sample is spread over all labels. It is sent to the documents, as it is small by
    construction, so no text is shuffled. Null labels and labels without a document are ignored.
    """
    sample = spread_sample(labels.where("label is not null").select("doc_id", "label"), sample_size)
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(sample), "doc_id")
            .select("doc_id", "label", "text")
            .mapInPandas(_describe_batches, "doc_id string, label double, features array<double>")
            .toPandas().sort_values("doc_id"))
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return train(features, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every document: the chance of label 1, from its whole text alone.

    Null and empty texts are scored as a text without words. The model is a few small tables.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([describe(data) for data in batch.column(1).to_pylist()], float)
            scores = shipped.value.scores(features.reshape(batch.num_rows, len(FEATURES)))
            yield batch.set_column(1, "score", pa.array(scores))

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, score double")
