"""Approximate nearest neighbours with a tree of k-means centres, searched best bin first.

The tree is fitted on a bounded sample, then every vector is sent down to a leaf. A query keeps a
priority queue of branches by the distance to their centres, always opens the nearest one next, and
so meets the leaves in a promising order. How many leaves to visit is calibrated: for some queries
the true neighbours are found by comparing them with all vectors, and the visits are widened until
the wanted share of these neighbours lies in the visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.texts import spread_sample
from shelfwise.session import cut_lineage

#: Vectors that the tree is fitted on, and queries that the visits are calibrated with.
SAMPLE_SIZE = 50_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_SAMPLE = 100
RECALL = 0.95
#: Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class Tree:
    """Centres by node; ``children`` holds the nodes below, and a leaf's number as ``-1 - leaf``."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))] if self.leaves > 1 else []
        while todo:
            node, rows = todo.pop()
            nearest = _distances(vectors[rows], self.centres[node]).argmin(axis=1)
            for branch, child in enumerate(self.children[node]):
                part = rows[nearest == branch]
                if child < 0:
                    found[part] = -1 - child
                elif len(part):
                    todo.append((child, part))
        return found

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a best-bin-first search opens them."""
        if self.leaves == 1:
            yield 0
            return
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if node < 0:
                yield -1 - node
                continue
            for distance, child in zip(_distances(query[None, :], self.centres[node])[0],
                                       self.children[node], strict=True):
                heapq.heappush(queue, (float(distance), child))


def _distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances, good enough to choose centres by."""
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ others.T + (others ** 2).sum(1)[None, :]


def exact_distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE) -> Tree:
    """Split the sample by k-means until ``leaf_sample`` vectors or fewer share a leaf."""
    rng = np.random.default_rng(3)
    centres: list[np.ndarray] = []
    children: list[list[int]] = []
    leaves = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_sample:
            means, nearest = _k_means(rows, branches, rng)
            if len(means) > 1:
                node = len(centres)
                centres.append(means)
                children.append([])
                children[node] = [grow(rows[nearest == i]) for i in range(len(means))]
                return node
        leaves += 1
        return -leaves

    grow(sample)
    return Tree(centres, children, leaves)


def _k_means(rows: np.ndarray, count: int, rng: np.random.Generator,
             rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    means = rows[rng.choice(len(rows), count, replace=False)]
    means = np.unique(means, axis=0)
    for _ in range(rounds):
        nearest = _distances(rows, means).argmin(axis=1)
        means = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    nearest = _distances(rows, means).argmin(axis=1)
    used, nearest = np.unique(nearest, return_inverse=True)
    return means[used], nearest


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector``: rows that can be compared, with doubles.

    Null and zero vectors and those with null or non-finite numbers take no part; neither do
    vectors without an id or of another length than the table's most frequent one.
    """
    rows = embeddings.where("vec_id is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def _top(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` smallest scores, ties to the smaller id."""
    if len(scores) > count:
        edge = np.partition(scores, count - 1)[count - 1]
        near = np.flatnonzero(scores <= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], scores[near]))][:count]


def _matrix(column) -> np.ndarray:
    return np.array(list(column), float)


def _true_neighbours(queries: Broadcast, count: int) -> Callable:
    """Each block of vectors compared with all calibration queries: their nearest in the block."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            leaves = batch["leaf"].to_numpy()
            for number, query in enumerate(queries.value):
                scores = exact_distances(query, vectors)
                scores[scores == 0] = np.inf  # the query itself
                best = _top(ids, scores, count)
                yield pd.DataFrame({"query": number, "vec_id": ids[best], "leaf": leaves[best],
                                    "score": scores[best]})
    return run


def calibrate_visits(vectors: DataFrame, tree: Broadcast, neighbours: int,
                     recall: float = RECALL, queries: int = CALIBRATION_QUERIES) -> int:
    """The fewest leaves to visit so that ``recall`` of the true neighbours are among them.

    About ``queries`` vectors are compared with all others, in blocks, so the work grows in line
    with the table and not with its square.
    """
    chosen = _matrix(spread_sample(vectors, queries, "vec_id").select("vector").toPandas()["vector"])
    if not len(chosen):
        return 1
    shipped = vectors.sparkSession.sparkContext.broadcast(chosen)
    ranked = Window.partitionBy("query").orderBy("score", "vec_id")
    nearest = (vectors.select("vec_id", "leaf", "vector")
               .mapInPandas(_true_neighbours(shipped, neighbours), "query int, vec_id long, leaf long, score double")
               .withColumn("rank", F.row_number().over(ranked))
               .where((F.col("rank") <= neighbours) & (F.col("score") < float("inf")))
               .groupBy("query").agg(F.collect_list("leaf").alias("leaves")).collect())
    places = []
    for row in nearest:
        order = {leaf: place for place, leaf in enumerate(tree.value.visit(chosen[row["query"]]), 1)}
        places += [order[leaf] for leaf in row["leaves"]]
    if not places:
        return 1
    return int(np.sort(places)[max(0, int(np.ceil(recall * len(places))) - 1)])


def _search_piece(wanted: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """For each query its nearest among the vectors of those leaves that it visits."""
    def search(queries: pd.DataFrame, piece: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(piece):
            vectors, firsts, ids = _matrix(piece["vector"]), piece["vec_id"].to_numpy(), list(piece["ids"])
            leaves, leaf_of = np.unique(piece["leaf"].to_numpy(), return_inverse=True)
            slack = 1e-9 * (1 + (vectors ** 2).sum(1).max())
            for at in range(0, len(queries), 100):
                part = queries.iloc[at:at + 100]
                points = _matrix(part["vector"])
                rough = _distances(points, vectors)
                for query, visited, point, guess in zip(part["query"], part["leaves"], points, rough, strict=True):
                    guess[~np.isin(leaves, visited)[leaf_of]] = np.inf
                    last = np.partition(guess, wanted - 1)[wanted - 1] if len(guess) > wanted else np.inf
                    # Rough distances choose the candidates, with some to spare; exact ones rank them.
                    near = np.flatnonzero((guess <= last + slack * (1 + (point ** 2).sum())) & np.isfinite(guess))
                    scores = exact_distances(point, vectors[near])
                    best = _top(firsts[near], scores, wanted)
                    pairs = sorted((score, vec_id) for score, i in zip(scores[best].tolist(), near[best], strict=True)
                                   for vec_id in ids[i])
                    found += [(query, score, vec_id) for score, vec_id in pairs[:wanted]]
        return pd.DataFrame(found, columns=["query", "score", "vec_id"])
    return search


def _pieces(sizes: dict[int, int]) -> list[tuple[int, int, int]]:
    """``leaf, piece, blocks``: neighbouring leaves share a piece of about ``BLOCK_ROWS`` vectors.

    Leaves are numbered along the tree, so a query that visits one leaf of a piece often visits
    others too. A leaf that is larger by itself is cut into blocks.
    """
    rows, piece, filled = [], 0, 0
    for leaf, size in sorted(sizes.items()):
        if filled and filled + size > BLOCK_ROWS:
            piece, filled = piece + 1, 0
        filled += size
        rows.append((leaf, piece, -(-size // BLOCK_ROWS)))
    return rows


def _opened(leaves: Iterator[int], sizes: dict[int, int], visits: int, wanted: int) -> Iterator[int]:
    """The first ``visits`` leaves, and more until they hold ``wanted`` vectors."""
    held = 0
    for place, leaf in enumerate(leaves, 1):
        held += sizes.get(leaf, 0)
        yield leaf
        if place >= visits and held >= wanted:
            return


def _search(vectors: DataFrame, queries: DataFrame, tree: Broadcast, visits: int, wanted: int) -> DataFrame:
    """``query, score, vec_id``: the ``wanted`` nearest in the first ``visits`` leaves.

    A query whose leaves hold fewer vectors than that opens further ones.
    """
    spark = vectors.sparkSession
    # One row per leaf, and the sample bounds the number of leaves.
    sizes = {row["leaf"]: row["count"] for row in vectors.groupBy("leaf").count().collect()}
    if not sizes:
        return spark.createDataFrame([], "query long, score double, vec_id long")
    places = _pieces(sizes)
    piece_of = {leaf: piece for leaf, piece, _ in places}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query, vector in zip(batch["query"], batch["vector"], strict=True):
                leaves: dict[int, list[int]] = {}
                for leaf in _opened(tree.value.visit(np.array(vector, float)), sizes, visits, wanted):
                    if leaf in piece_of:
                        leaves.setdefault(piece_of[leaf], []).append(leaf)
                rows += [(query, vector, piece, found) for piece, found in leaves.items()]
            yield pd.DataFrame(rows, columns=["query", "vector", "piece", "leaves"])

    asked = cut_lineage(queries.select("query", "vector").mapInPandas(
        visit, "query long, vector array<double>, piece long, leaves array<long>"))
    asking = {row["piece"]: row["count"] for row in asked.groupBy("piece").count().collect()}
    plan = F.broadcast(spark.createDataFrame(
        [(leaf, piece, blocks, -(-asking.get(piece, 0) // BLOCK_ROWS)) for leaf, piece, blocks in places],
        "leaf long, piece long, blocks long, parts long"))
    pieces = F.broadcast(plan.groupBy("piece").agg(F.max("blocks").alias("blocks"), F.max("parts").alias("parts")))
    left = (asked.join(pieces, "piece")
            .withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("piece", "block", "part", "query", "vector", "leaves"))
    right = (vectors.join(plan.where("parts > 0"), "leaf")
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("piece", "block", "part", "vec_id", "ids", "vector", "leaf"))
    key = ["piece", "block", "part"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        _search_piece(wanted), "query long, score double, vec_id long")
    ranked = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= wanted).drop("rank")


def nearest_neighbours(embeddings: DataFrame, is_query: Column, neighbours: int = 10,
                       recall: float = RECALL) -> DataFrame:
    """For each query row its nearest other rows: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``. ``score`` is the Euclidean distance in double
    precision; ranks start at 1 and ties go to the smaller ``vec_id``. If fewer rows than wanted
    exist, each query gets them all. A row that is repeated, with its id and vector, counts once; rows
    that share an id but not the vector are rows of their own.

    Equal vectors are searched and compared once. They keep their ``neighbours + 1`` smallest ids:
    no query can need more of them, since ties go to the smaller id. Leaves are searched in pieces
    of about ``BLOCK_ROWS`` vectors, each of which returns its nearest only.
    """
    context = embeddings.sparkSession.sparkContext
    wanted = neighbours + 1  # a query may find itself
    rows = cut_lineage(usable_vectors(embeddings).distinct())
    same = Window.partitionBy("vector").orderBy("vec_id")
    unique = cut_lineage(
        rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= wanted)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .select(F.col("ids")[0].alias("vec_id"), "ids", "vector"))

    sample = spread_sample(unique, SAMPLE_SIZE, "vec_id").select("vec_id", "vector").toPandas()
    points = _matrix(sample.sort_values("vec_id")["vector"])
    tree = context.broadcast(fit_tree(points) if len(points) else Tree([], [], 1))

    @F.pandas_udf("long")
    def leaf_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.value.leaf_of(_matrix(vectors)))

    vectors = cut_lineage(unique.withColumn("leaf", leaf_of("vector")))
    visits = calibrate_visits(vectors, tree, neighbours, recall)

    asked = rows.where(is_query)
    points = cut_lineage(asked.groupBy("vector").agg(F.min("vec_id").alias("query")))
    nearest = (_search(vectors, points, tree, visits, wanted).groupBy("query")
               .agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("nearest")))
    others = F.filter("nearest", lambda other: (other["vec_id"] != F.col("query_id")) | (other["score"] > 0))
    return (asked.withColumnRenamed("vec_id", "query_id").join(points, "vector").join(nearest, "query")
            .select("query_id", F.posexplode(F.slice(others, 1, neighbours)).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.score"))
