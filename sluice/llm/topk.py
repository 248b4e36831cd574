"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks.  A block keeps, for each dimension, its vectors
sorted by that component.  For a query the lists are read side by side from the
end that the sign of the query's component favours; each vector met is scored in
full.  No vector further down can score above the threshold, the sum of query
component times list value at the current depth.  Once the k-th best score is
above the threshold, the block is done.

Queries are dealt into blocks as well and every query block meets every vector
block, so a task's memory depends on the block sizes alone.  Scores are whole
numbers, and equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

VECTORS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 2048
FIRST_DEPTH = 32

BEST = "query_id long, vec_id long, score long"


def whole(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component, or null for a vector that is null,
    empty, or holds a null, infinite or not-a-number component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when((F.size(vector) > 0) & usable,
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class Lists:
    """The vectors of one block with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)

    def best(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than the query's own."""
        n = len(self.ids)
        seen = np.zeros(n, bool)
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        up, dims = query > 0, np.flatnonzero(query)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            end = min(n, depth + step)
            # From the largest values down for positive components, from the smallest up for negative ones.
            met = np.concatenate([self.rising[n - end:n - depth, up].ravel(),
                                  self.rising[depth:end, ~up & (query != 0)].ravel()]) if len(dims) else np.arange(n)
            fresh = np.zeros(n, bool)
            fresh[met] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh)
            new = new[self.ids[new] != query_id]
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            if len(found) > k:
                top = np.lexsort((found, -scores))[:k]  # places rise with ids
                found, scores = found[top], scores[top]
            last = np.where(up, self.values[n - end], self.values[end - 1])
            if not len(dims) or len(found) == k and scores.min() > int(last @ query):
                break
            depth, step = end, step * 4
        top = np.lexsort((found, -scores))[:k]
        return self.ids[found[top]], scores[top]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k best vectors: query_id, rank, vec_id, score.

    Both frames have vec_id and a whole-number array ``v`` (null: takes no
    part).  Only vectors of a query's own length are compared with it.  A vector
    with the query's id is left out; repeated rows of other vectors each count.
    Components must stay below 2**28 so that scores are exact."""
    vectors, queries = (df.select("vec_id", "v").where("v IS NOT NULL AND vec_id IS NOT NULL") for df in (vectors, queries))

    def blocks(df: DataFrame, size: int) -> int:
        return -(-df.count() // size) or 1

    n_vectors, n_queries = blocks(vectors, VECTORS_IN_BLOCK), blocks(queries, QUERIES_IN_BLOCK)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select(
            "vec_id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    key = ["dims", "vector_block", "query_block"]

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            lists = Lists(own["vec_id"].to_numpy(), np.stack(own["v"].to_numpy()))
            for query_id, query in zip(asked["vec_id"], asked["v"]):
                ids, scores = lists.best(np.asarray(query), query_id, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    found = (dealt(vectors, "vector_block", n_vectors, "query_block", n_queries).groupBy(key)
             .cogroup(dealt(queries, "query_block", n_queries, "vector_block", n_vectors).groupBy(key))
             .applyInPandas(search, BEST))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every embedding whose id is divisible by 100, among all others."""
    vectors = read_table(spark, data_dir, "embeddings", ("vec_id", "embedding")).select("vec_id", whole(F.col("embedding")).alias("v"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
