"""Exact search for the largest inner products with ball trees.

Vectors are dealt into shards, each with a ball tree. For a query, the product
with any vector of a ball is at most its product with the centre plus its norm
times the radius; balls are visited in that order and skipped once the bound is
below the query's k-th best score so far. A first search in one shard gives
every query such a score, which all shards then start from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.corpus import staged

SCALE = 256
SHARD_VECTORS = 20_000
BLOCK_QUERIES = 5_000
LEAF_VECTORS = 200
NO_SCORE = np.iinfo(np.int64).min
RESULT = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``vector``, the integers floor(scale * x).

    Rows without a vec_id and vectors that are null, empty, or hold null or
    non-finite numbers take no part. Of rows with the same vec_id the one with
    the smallest vector counts.
    """
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where("vec_id is not null and embedding is not null").where(usable)
    return (
        whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


class BallTree:
    """A ball tree over integer vectors, for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        self.nodes: list[tuple[np.ndarray, float, object]] = []
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.leaf = ids[order], vectors[order], leaf
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        far = np.sqrt(((points - centre) ** 2).sum(axis=1))
        below: object = rows
        if len(rows) > self.leaf:
            # Split along the line between two points far apart.
            one = points[far.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            side = np.argsort(points @ (other - one), kind="stable")
            half = len(rows) // 2
            below = (self._build(np.sort(rows[side[:half]])), self._build(np.sort(rows[side[half:]])))
        self.nodes.append((centre, float(far.max()), below))
        return len(self.nodes) - 1

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (vec_ids, scores) of each query; scores under its floor may be missing."""
        self.query_ids, self.queries, self.k = ids, queries, k
        self.best, self.found = np.full((len(ids), k), NO_SCORE), np.full((len(ids), k), -1)
        self.floors, self.norms = floors.copy(), np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        self._visit(self.root, np.arange(len(ids)))
        return self.found, self.best

    def _bounds(self, node: int, rows: np.ndarray) -> np.ndarray:
        centre, radius, _ = self.nodes[node]
        bound = self.queries[rows] @ centre + self.norms[rows] * radius
        return bound + 1e-9 * np.abs(bound) + 1e-3

    def _visit(self, node: int, rows: np.ndarray) -> None:
        # Equal scores are visited too: a smaller vec_id wins a tie.
        rows = rows[self._bounds(node, rows) >= self.floors[rows]]
        below = self.nodes[node][2]
        if not len(rows):
            return
        if isinstance(below, tuple):
            left, right = below
            first = self._bounds(left, rows) >= self._bounds(right, rows)
            for child, part in ((left, rows[first]), (right, rows[first]), (right, rows[~first]), (left, rows[~first])):
                if len(part):
                    self._visit(child, part)
            return
        scores = self.queries[rows] @ self.vectors[below].T
        scores[self.query_ids[rows][:, None] == self.ids[below][None, :]] = NO_SCORE
        top = np.argsort(-(scores + 1), axis=1, kind="stable")[:, : self.k]
        scores = np.concatenate([self.best[rows], np.take_along_axis(scores, top, axis=1)], axis=1)
        found = np.concatenate([self.found[rows], self.ids[below][top]], axis=1)
        order = np.lexsort((found, -(scores + 1)), axis=1)[:, : self.k]
        self.best[rows] = np.take_along_axis(scores, order, axis=1)
        self.found[rows] = np.take_along_axis(found, order, axis=1)
        self.floors[rows] = np.maximum(self.floors[rows], self.best[rows, -1])


def _searched(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Candidates and queries that share (size, shard, block), searched group by group."""

    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]).astype(np.int64))
        ids = asked["vec_id"].to_numpy()
        found, scores = tree.search(ids, np.stack(asked["vector"]).astype(np.int64), k, asked["floor"].to_numpy())
        frame = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": found.ravel(), "score": scores.ravel()})
        return frame[frame["score"] != NO_SCORE]

    keys = ["size", "shard", "block"]
    # Both sides may stem from one table; renaming keeps their columns apart.
    queries = queries.toDF(*queries.columns)
    return candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, RESULT)


def largest_products(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's k largest inner products.

    Both tables come from ``whole_vectors``. A query never finds its own
    vec_id, ties go to the smaller vec_id, and only vectors of the query's size
    compare. With fewer candidates than k, all are returned.
    """
    shards = candidates.count() // SHARD_VECTORS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1
    deal = lambda name, n: F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(n)).cast("int").alias(name)
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    size = F.size("vector").alias("size")
    dealt = candidates.select("*", size, deal("shard", shards), every("block", blocks))
    asked = queries.select("*", size, deal("block", blocks), F.lit(int(NO_SCORE)).alias("floor"))
    home = _searched(dealt, asked.select("*", deal("shard", shards)), k)
    floors = home.groupBy("query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
    started = (
        asked.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .withColumn("floor", F.coalesce("kth", "floor"))
        .select("vec_id", "vector", "size", "block", "floor", every("shard", shards))
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        _searched(dealt, started, k)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest products of every fiftieth vector of ``embeddings`` with all other vectors."""
    vectors = staged(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), "vectors")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
