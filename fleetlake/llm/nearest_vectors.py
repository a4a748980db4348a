"""Exact top-k vectors by inner product, with KD-trees over shards of the vectors.

Vectors are dealt to shards of bounded size. Each shard is split at medians
into small leaves, and every node keeps the tight box around its vectors. For a
query, no vector of a box scores above the product of the query with the box's
best corner; nodes are visited in that order until no bound beats the k-th
score found. A first pass over one shard gives each query a k-th score, which
then starts the search in all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.session import reuse
from fleetlake.sources.tables import read_table

SHARD_ROWS = 8192  # candidates a task searches, on average
QUERY_ROWS = 2048  # queries it searches them for, on average
LEAF_ROWS = 256
_NO_SCORE = np.iinfo(np.int64).min


class KdTree:
    """A KD-tree over integer vectors; ``ids`` break ties, the smaller first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.low, self.high, self.least_id, self.children, self.rows = [], [], [], [], []
        self._split(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        node = len(self.rows)
        self.low.append(low), self.high.append(high), self.least_id.append(int(self.ids[rows[0]]))
        self.children.append(None), self.rows.append(None)
        axis = int((high - low).argmax())
        if len(rows) <= LEAF_ROWS or high[axis] == low[axis]:
            self.rows[node] = rows
            return node
        values = own[:, axis]
        median = np.partition(values, len(values) // 2)[len(values) // 2]
        left = values < median
        if not left.any():
            left = values <= median
        self.children[node] = self._split(rows[left]), self._split(rows[~left])
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any vector inside each node's box could have, for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: list[float], own_id: int, k: int, floor: int) -> list[tuple[int, int]]:
        """The best ``k`` (score, -id) that reach ``floor``, without ``own_id``."""
        best: list[tuple[int, int]] = []
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            bound = -bound
            if bound < floor:
                break
            if len(best) == k and (bound, -self.least_id[node]) <= best[0]:
                if bound < best[0][0]:
                    break
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            lowest = max(floor, best[0][0]) if len(best) == k else floor
            near = np.flatnonzero(scores >= lowest)
            if len(near) > k + 1:  # rows stand in order of id, so a stable sort keeps ties right
                near = near[np.argsort(-scores[near], kind="stable")[: k + 1]]
            for i in near:
                vec_id = int(self.ids[rows[i]])
                if vec_id != own_id:
                    found = (int(scores[i]), -vec_id)
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
        return best


def _search(k: int):
    def run(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, int]] = []
        if len(candidates) and len(queries):
            tree = KdTree(candidates["vec_id"].to_numpy(np.int64), np.stack(candidates["vector"]))
            wanted = np.stack(queries["vector"]).astype(np.float64)
            bounds = tree.bounds(wanted)
            for i, (query_id, floor) in enumerate(zip(queries["query_id"].tolist(), queries["floor"].tolist())):
                out += [(query_id, -minus_id, score) for score, minus_id in tree.search(wanted[i], bounds[i].tolist(), query_id, k, floor)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """``floor(steps * x)`` of each component; null if the vector or a component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * steps))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~F.coalesce(bad, F.lit(True)), whole)


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` and ``queries`` have ``vec_id`` (long) and ``vector`` (array of
    whole numbers whose products stay below 2^53). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    vec_id, and a query never finds its own vec_id. Null vectors, null ids and
    empty vectors take no part; vectors are compared with those of equal length
    only. Of rows that repeat a vec_id, the greatest vector counts.
    """
    def tidy(rows: DataFrame) -> DataFrame:
        return (
            rows.where("vec_id is not null and vector is not null and size(vector) > 0")
            .groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("size", F.size("vector"))
        )

    candidates, wanted = reuse(tidy(vectors)), reuse(tidy(queries))
    shards = max(1, -(-candidates.count() // SHARD_ROWS))
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    spot = F.xxhash64("vec_id")
    candidates = candidates.withColumn("shard", F.pmod(spot, F.lit(shards)).cast("int"))
    wanted = wanted.select(
        F.col("vec_id").alias("query_id"), "vector", "size",
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), F.pmod(spot, F.lit(shards)).cast("int").alias("home"),
    )
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    key = ["size", "shard", "block"]
    dealt = candidates.select("vec_id", "vector", "size", "shard", every_block)

    def searched(asked: DataFrame) -> DataFrame:
        return dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(_search(k), "query_id long, vec_id long, score long")

    at_home = reuse(searched(wanted.select("query_id", "vector", "size", F.col("home").alias("shard"), "block", F.lit(_NO_SCORE).alias("floor"))))
    found = at_home
    if shards > 1:
        floors = at_home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
        elsewhere = (
            wanted.join(floors, "query_id", "left")
            .select("query_id", "vector", "size", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "home", "block", F.coalesce("floor", F.lit(_NO_SCORE)).alias("floor"))
            .where("shard != home").drop("home")
        )
        found = found.union(searched(elsewhere))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for each vec_id that ``every`` divides."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), whole_steps(F.col("embedding")).alias("vector"))
    return top_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
