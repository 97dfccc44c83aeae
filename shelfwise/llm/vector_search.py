"""Exact highest inner products by a KD-tree per shard of the vectors.

Each tree splits at medians and keeps the tight bounding box of every node.  A box
bounds the inner product of a query with anything in it, so nodes are visited best first
and a search ends when no box can beat the k-th score.  Each query first searches the
shard it lies in; that k-th score goes with it to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.runtime import ship_package
from shelfwise.sources.tables import scratch_path, write_snapshot

SHARD_ROWS = 8192
QUERY_ROWS = 1024
LEAF = 64
_EXACT = 2.0**53


class KDTree:
    """Median splits of the widest dimension down to leaves of at most ``LEAF`` vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, low, high, self.children, self.rows = np.arange(len(ids)), [], [], [], []
        todo = [(0, len(ids))]
        for start, stop in todo:  # grows while it is read: nodes come in breadth-first order
            part = vectors[order[start:stop]]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            self.rows.append((start, stop))
            wide = int(np.argmax(high[-1] - low[-1])) if part.shape[1] else 0
            if stop - start <= LEAF or not part.shape[1]:
                self.children.append(())
                continue
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(part[:, wide], middle)]
            self.children.append((len(todo), len(todo) + 1))
            todo += [(start, start + middle), (start + middle, stop)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the highest inner product its box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best other vectors that reach ``least``; ties go to smaller ids."""
        scores, ids = np.zeros(0, self.vectors.dtype), np.zeros(0, np.int64)
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < least:
                break
            for child in self.children[node]:
                if bounds[child] >= least:
                    heapq.heappush(queue, (-bounds[child], child))
            if not self.children[node]:
                part = slice(*self.rows[node])
                found = self.vectors[part] @ query
                good = (found >= least) & (self.ids[part] != own)
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[part][good]])
                if len(ids) > k:
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                if len(ids) == k:
                    least = max(least, scores.min())
        return scores, ids


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(len(column), -1)


def _search(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if vectors.num_rows and queries.num_rows:
            points, asked = _matrix(vectors["vector"]), _matrix(queries["vector"])
            largest = float(np.abs(points).max(initial=0)) * float(np.abs(asked).max(initial=0)) * points.shape[1]
            kind = np.float64 if largest < _EXACT else object  # floats hold these sums exactly, or Python's integers do
            tree, asked = KDTree(vectors["vec_id"].to_numpy(), points.astype(kind)), asked.astype(kind)
            least = [float("-inf") if x is None else x for x in queries["least"].to_pylist()]
            for own, query, bounds, floor in zip(queries["vec_id"].to_pylist(), asked, tree.bounds(asked), least):
                scores, ids = tree.search(own, query, bounds, k, floor)
                rows += [(own, i, min(max(int(s), -(2**63)), 2**63 - 1)) for s, i in zip(scores, ids.tolist())]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query: query_id, rank (from 1), vec_id and score of its k highest inner products.

    Both tables have vec_id and vector (array of whole numbers).  A query is never its own
    answer; ties go to smaller ids; fewer than k candidates are all returned.  Vectors are
    only compared with those of their own length.  Rows with a null id, a null vector or a null
    component take no part.  Of several rows with one id the smallest vector counts.
    Scores beyond 64 bits are cut to the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = lambda df: (
        df.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))
    )
    points = write_snapshot(whole(vectors), scratch_path(spark, "vectors"))
    asked = write_snapshot(whole(queries), scratch_path(spark, "query-vectors"))
    shards, blocks = points.count() // SHARD_ROWS + 1, asked.count() // QUERY_ROWS + 1
    shard = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    points, asked = points.withColumn("shard", shard(shards, 1)), asked.withColumn("home", shard(shards, 1))
    asked = asked.withColumn("block", shard(blocks, 2)).withColumn("size", F.size("vector"))
    points = points.withColumn("size", F.size("vector")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys, schema = ["shard", "block", "size"], "query_id long, vec_id long, score long"

    def searched(some: DataFrame) -> DataFrame:
        found = points.groupBy(*keys).cogroup(some.groupBy(*keys)).applyInArrow(_search(k), schema)
        return write_snapshot(found, scratch_path(spark, "vector-hits"))

    near = searched(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long")))
    least = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    others = asked.join(least, "vec_id", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    hits = near.union(searched(others.where("shard <> home")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
