"""Nearest neighbours of vectors by a permutation index.

A vector is described by the order of its nearest pivots: close vectors see the pivots in nearly
the same order. Every vector is posted, with the rank, in the inverted file of each of its
``PREFIX`` nearest pivots. A query runs through the files of its own pivots, which sums up the
footrule distance (the differences of the ranks) to every posted vector, and the best
``RERANKED`` share is compared with the query by true distance.

The vectors are indexed in blocks, and every block of queries meets every block of vectors once, so
a task holds one block of each whatever the number of vectors.

Defined cases: vectors that are NULL, zero, of another length than most, or hold NULL or non-finite
components take no part; of rows with one id one takes part; ties go to the smaller id; with fewer
than ``k`` candidates all are returned; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cardwatch.llm.tables import materialise, read_corpus

PIVOTS = 256  # a sample of the vectors, chosen by a hash of their ids
PREFIX = 32
RERANKED = 0.25
RERANKED_AT_LEAST = 200

VECTOR_BLOCK = 8_192
QUERY_BLOCK = 1_024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that can be searched."""
    v = F.col("embedding")
    proper = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = materialise(vectors.where(v.isNotNull()).where(proper).select("vec_id", v.cast("array<double>").alias("vector")).dropDuplicates(["vec_id"]), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The numbers of the nearest pivots of every vector, nearest first."""
    distances = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :prefix].astype(np.int16)


class InvertedFiles:
    """For every pivot, the vectors that have it among their nearest, with its rank there."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.prefix = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.vector, self.rank = np.divmod(by_pivot, self.prefix)
        self.begin = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))

    def closest(self, order: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors of least footrule distance to a query's pivot order.

        With pivots outside a prefix ranked right after it, every shared pivot lowers the distance
        by twice the room between the worse of its two ranks and the end of the prefix.
        """
        if count >= self.size:
            return np.arange(self.size)
        shared = np.zeros(self.size, dtype=np.int64)
        for rank, pivot in enumerate(order):
            file = slice(self.begin[pivot], self.begin[pivot + 1])
            shared[self.vector[file]] += self.prefix - np.maximum(self.rank[file], rank)
        return np.argpartition(-shared, count - 1)[:count]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, n_pivots: int = PIVOTS, prefix: int = PREFIX, reranked: float = RERANKED) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest other vectors found.

    Both tables have ``vec_id`` and ``vector``, all of one length.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").collect()
    pivots = np.array([r["vector"] for r in sample])
    prefix = min(prefix, len(pivots))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            ids, points, wanted = block["vec_id"].to_numpy(), np.stack(block["vector"]), np.stack(asked["vector"])
            files = InvertedFiles(nearest_pivots(points, pivots, prefix), len(pivots))
            count = max(int(np.ceil(reranked * len(ids))), RERANKED_AT_LEAST)
            for query_id, query, order in zip(asked["vec_id"], wanted, nearest_pivots(wanted, pivots, prefix)):
                near = files.closest(order, count)
                near = near[ids[near] != query_id]
                score = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, VECTOR_BLOCK), (queries, QUERY_BLOCK)))
    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    v = vectors.withColumn("v", block(blocks)).withColumn("q", every(query_blocks))
    q = queries.withColumn("q", block(query_blocks)).withColumn("v", every(blocks))
    found = v.groupBy("v", "q").cogroup(q.groupBy("v", "q")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = usable_vectors(read_corpus(spark, data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
