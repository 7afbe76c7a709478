"""Exact top-k inner products by reading sorted lists without random access.

Every dimension is a list of vectors sorted by component.  For a query, each
list is read from the end that scores highest; a vector's score so far, plus
what the unread parts can still add at least and at most, bounds its score.
Reading stops once few vectors outside the best k can still qualify, and the
scores of those left are resolved exactly.

Queries and vectors are dealt into blocks of bounded size, one task reads the
lists of one vector block for one query block, and the best of each block are
merged by query.

Vectors that are null or hold a null or non-finite component take no part.  A
query meets vectors of its own length only, and never rows with its own id.
Ties go to the smaller id; an empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

VECTOR_BLOCK = 16_384
QUERY_BLOCK = 1_024
# With dozens of dimensions, bounds leave few vectors open only when most of each list is read.
DEPTHS = (0.9, 1.0)
OPEN_PER_ANSWER = 8


def quantised(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """Valid vectors with components ``floor(scale * x)``."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(embedding).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)).alias("v"),
        F.size(embedding).alias("dims"))


def still_open(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Which vectors can be among the k best of each query, and how much of each list was read to tell."""
    n = len(vectors)
    reach = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float32 if reach < 2**24 else np.float64
    x, up, down = vectors.astype(kind), np.maximum(queries, 0).T.astype(kind), np.minimum(queries, 0).T.astype(kind)
    lists = np.sort(x, axis=0)
    for depth in DEPTHS:
        read = min(n, max(k + 1, math.ceil(n * depth)))
        if read < n:
            # The next value of each list bounds what is unread; equal values count as unread.
            high, low = lists[n - read - 1], lists[read]
            from_top, from_bottom = x > high, x < low
            most = np.where(from_top, x, high) @ up + np.where(from_bottom, x, low) @ down
            least = np.where(from_top, x, lists[0]) @ up + np.where(from_bottom, x, lists[-1]) @ down
        else:
            most = least = x @ (up + down)
        most[own] = -np.inf
        if least is not most:
            least[own] = -np.inf
        enough = np.partition(least, n - k, axis=0)[n - k] if k < n else np.full(len(queries), -np.inf)
        open_ = (most >= enough) & ~own
        if read == n or open_.sum() <= OPEN_PER_ANSWER * k * len(queries):
            break
    return open_, read


def read_lists(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one block for every query: query position, vector position, score."""
    open_, _ = still_open(vectors, queries, ids[:, None] == query_ids[None, :], k)
    at, query = np.nonzero(open_)
    score = np.einsum("ij,ij->i", vectors[at], queries[query])
    order = np.lexsort((ids[at], -score, query))
    at, query, score = at[order], query[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], at[rank < k], score[rank < k]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
            scale: int = 64, vector_block: int = VECTOR_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k highest integer inner products of every query row: query_id, rank, vec_id, score."""
    rows = quantised(vectors, vec_id, embedding, scale)
    queries = quantised(vectors.filter(is_query), vec_id, embedding, scale)
    n_vectors, n_queries = vectors.count(), vectors.filter(is_query).count()
    blocks, query_blocks = max(1, math.ceil(n_vectors / vector_block)), max(1, math.ceil(n_queries / query_block))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, query_ids = stored["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        query, at, score = read_lists(np.stack(stored["v"]), ids, np.stack(asked["v"]), query_ids, k)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[at], "score": score})

    keys = ["dims", "query_block", "block"]
    found = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*keys)
             .cogroup(dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
