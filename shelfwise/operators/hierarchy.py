"""Category trees: ancestor closure, roots, leaves, ingestion targets, cycles, subtree counts.

The category table is an adjacency list (``id``, ``parent_id``) of any depth that may hold
cycles and dangling parents. The ancestor closure is computed over categories only (never over
products), in a number of rounds that grows with the logarithm of the tree's depth. The closure is a
vocabulary-sized table: joins against it are left to adaptive execution, which broadcasts it once its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import site_of
from shelfwise.session import cut_lineage


def category_ancestors(spark: SparkSession, category: DataFrame) -> DataFrame:
    """``(category_id, depth, ancestor_id)``: each category (depth 0), then its parents.

    A walk stops at a null parent, after a parent id that is not in the table (which is included
    and ends the walk), or just before an id already on its chain. ``deactivated`` is ignored.

    Each category holds its chain so far, and a join appends the chain of the last id on it, so chains
    double in length. A chain that is shorter than it could be has ended. Every other time the chains are
    written to the shared checkpoint folder, so callers that read the closure several times don't repeat
    the walk.
    """
    chains = (category.where("id is not null").select("id", "parent_id").dropDuplicates(["id"])
              .select("id", F.array_compact(F.array("id", "parent_id")).alias("chain")))
    chains = chains.select("id", F.array_distinct("chain").alias("chain"))
    length = 2
    while True:
        for _ in range(2):
            chains, length = _doubled(chains, length), 2 * length - 1
        chains = cut_lineage(chains)
        if chains.where(F.size("chain") == length).isEmpty():
            return chains.select(F.col("id").alias("category_id"), F.posexplode("chain").alias("depth", "ancestor_id"))


def _doubled(chains: DataFrame, length: int) -> DataFrame:
    """Append to each chain of full ``length`` that of its last id, up to the first repeated id."""
    following = chains.select(F.col("id").alias("_last"), F.col("chain").alias("_following"))
    last = F.when(F.size("chain") == length, F.element_at("chain", -1))
    joined = F.array_distinct(F.concat("chain", F.coalesce("_following", F.array().cast("array<string>"))))
    return (chains.withColumn("_last", last).join(following, "_last", "left")
            .select("id", joined.alias("chain")))


def is_active(col: str = "deactivated"):
    """Active means ``deactivated`` is false; null counts as not active."""
    return F.coalesce(F.col(col) == F.lit(False), F.lit(False))


def active_roots(category: DataFrame) -> DataFrame:
    """``(site, id)`` of each site's active level-1 categories."""
    return (category.filter((F.col("level") == 1) & is_active())
            .select(site_of("id").alias("site"), "id"))


def leaf_categories(spark: SparkSession, category: DataFrame,
                    closure: DataFrame | None = None) -> DataFrame:
    """``(root_id, id)``: active childless categories strictly below each active root.

    Every category on the path from the leaf up to (not including) the root must be active. A
    deactivated child still makes its parent a non-leaf.
    """
    closure = category_ancestors(spark, category) if closure is None else closure
    roots = active_roots(category).select(F.col("id").alias("root_id"))
    flags = category.select(F.col("id").alias("ancestor_id"),
                            (~is_active()).alias("_inactive"))
    # Depth of the nearest inactive category on each chain (the category itself is depth 0).
    first_inactive = (closure.join(flags, "ancestor_id", "left")
                      .filter(F.col("_inactive"))
                      .groupBy("category_id").agg(F.min("depth").alias("_stop")))
    parents = category.select(F.col("parent_id").alias("category_id")).where(
        F.col("category_id").isNotNull()).distinct()
    below = (closure.filter(F.col("depth") > 0)
             .join(roots, closure["ancestor_id"] == roots["root_id"])
             .join(first_inactive, "category_id", "left")
             .filter(F.col("_stop").isNull() | (F.col("_stop") > F.col("depth")))
             .join(parents, "category_id", "left_anti"))
    return below.select("root_id", F.col("category_id").alias("id")).distinct()


def target_categories(spark: SparkSession, category: DataFrame, scope: str = "leaves",
                      closure: DataFrame | None = None) -> DataFrame:
    """``(site, category_id)``: the distinct leaves under all active roots of each site.

    ``scope="all"`` instead lists every category whose parent exists in the table.
    """
    if scope == "all":
        ids = category.select("id").distinct()
        has_parent = (category.select(F.col("id").alias("category_id"), "parent_id")
                      .join(ids.withColumnRenamed("id", "parent_id"), "parent_id", "left_semi"))
        leaves = has_parent.select("category_id")
    else:
        leaves = leaf_categories(spark, category, closure).select(
            F.col("id").alias("category_id"))
    return leaves.distinct().select(site_of("category_id").alias("site"), "category_id")


def category_cycles(spark: SparkSession, category: DataFrame,
                    closure: DataFrame | None = None) -> DataFrame:
    """``(id, cycle_length)`` of categories whose parent chain returns to themselves.

    The guarded walk stops just before the repeat, so a category is on a cycle exactly when the
    parent of the last id on its chain is the category itself.
    """
    closure = category_ancestors(spark, category) if closure is None else closure
    edges = category.select(F.col("id").alias("ancestor_id"),
                            F.col("parent_id").alias("category_id")).dropDuplicates(
        ["ancestor_id"])
    return (closure.join(edges, ["ancestor_id", "category_id"])
            .groupBy("category_id").agg((F.min("depth") + 1).alias("cycle_length"))
            .select(F.col("category_id").alias("id"), F.col("cycle_length").cast("int")))


def subtree_products(spark: SparkSession, category: DataFrame, product_category: DataFrame,
                     closure: DataFrame | None = None) -> DataFrame:
    """``(category_id, product_id)`` for every product linked at or below each category.

    Distinct pairs: repeated links and several links inside one subtree give one row.
    """
    closure = category_ancestors(spark, category) if closure is None else closure
    links = product_category.select("product_id", "category_id")
    return (links.join(closure.select("category_id", "ancestor_id"), "category_id")
            .select(F.col("ancestor_id").alias("category_id"), "product_id").distinct())


def subtree_counts(spark: SparkSession, category: DataFrame, product_category: DataFrame,
                   closure: DataFrame | None = None) -> DataFrame:
    """``(category_id, products)``: distinct products at or below each category, zero included.

    The distinct count runs as a two-step aggregate (pairs first, then counts), so a root that
    holds every product is counted map-side on all executors.
    """
    pairs = subtree_products(spark, category, product_category, closure)
    counts = pairs.groupBy("category_id").agg(F.count("*").alias("products"))
    ids = category.select(F.col("id").alias("category_id")).distinct()
    return (ids.join(counts, "category_id", "left")
            .select("category_id", F.coalesce("products", F.lit(0)).cast("bigint")
                    .alias("products")))


def nearest_level(category: DataFrame, closure: DataFrame, level: int = 1) -> DataFrame:
    """``(category_id, top_id)``: the nearest ancestor (or self) at ``level``, if any."""
    at_level = category.filter(F.col("level") == level).select(
        F.col("id").alias("ancestor_id")).distinct()
    return (closure.join(at_level, "ancestor_id")
            .groupBy("category_id")
            .agg(F.min_by("ancestor_id", "depth").alias("top_id")))
