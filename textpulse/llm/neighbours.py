"""Nearest vectors by cosine, with collision-counting hashing.

Vectors are projected on random lines, and each line keeps its projections in a sorted array. A
query opens a window around its own projection on every line and counts how often each vector falls
inside. The windows widen step by step (virtual rehashing), and vectors that collide on enough lines
are verified with the exact cosine. A query stops when enough vectors have been verified.

Vectors and queries are dealt into blocks of bounded size, and each pair of blocks is one group of
a join. So neither the index nor the queries ever have to fit one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
# Share of the lines on which a vector must collide, half width of the first windows, and their growth.
COLLISIONS = 0.75
FIRST_WIDTH = 1.0
GROWTH = 1.15
# Verified vectors at which a query stops: so many, and this share of its block.
VERIFIED = 50
VERIFIED_SHARE = 0.14
BLOCK_ROWS = 8192


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Lines:
    """Sorted projections of the vectors of one block, all lines behind each other in one rising array."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lengths = np.sqrt((vectors ** 2).sum(1))
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        projected = ((vectors / self.lengths[:, None]) @ self.directions).T
        # Lines lie so far apart that no window of one reaches the next.
        reach = 1 + np.sqrt((self.directions ** 2).sum(0)).max()
        self.starts, self.reach = 4 * reach * np.arange(LINES), reach
        order = np.argsort(projected, axis=1, kind="stable")
        self.order = order.ravel()
        self.sorted = (np.take_along_axis(projected, order, 1) + self.starts[:, None]).ravel()

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Positions of the vectors that collide with a query of length 1 often enough."""
        n, least = len(self.vectors), int(np.ceil(COLLISIONS * LINES))
        enough = min(n, VERIFIED + int(VERIFIED_SHARE * n))
        own, width = query @ self.directions + self.starts, FIRST_WIDTH
        counts = np.zeros(n, np.int64)
        low = high = np.searchsorted(self.sorted, own)
        while True:
            wider = min(width, 2 * self.reach)
            lower, higher = np.searchsorted(self.sorted, own - wider), np.searchsorted(self.sorted, own + wider, "right")
            fresh = [self.order[a:b] for a, b in zip((*lower, *high), (*low, *higher), strict=True)]
            counts += np.bincount(np.concatenate(fresh), minlength=n)
            found = np.flatnonzero(counts >= least)
            if len(found) >= enough:
                return found
            low, high, width = lower, higher, width * GROWTH

    def nearest(self, query: np.ndarray, length: float, ids: np.ndarray, own: int, k: int) -> list[tuple[int, float]]:
        """The ``k`` verified vectors of largest cosine, without the query's own id."""
        found = self.candidates(query / length)
        found = found[ids[found] != own]
        score = (self.vectors[found] * query).sum(1) / (self.lengths[found] * length)
        best = np.lexsort((ids[found], -score))[:k]
        return list(zip(ids[found][best].tolist(), score[best].tolist(), strict=True))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest rows of every query: query_id, rank from 1, vec_id, score (cosine).

    ``vectors`` has vec_id and embedding. Ties go to the smaller vec_id. Rows without id or
    direction take no part, repeated rows count once, and vectors of different lengths never meet.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")).distinct()
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, parts = max(1, -(-n // block_rows)), max(1, -(-asking // block_rows))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dimension = F.size("embedding").alias("dimension")
    data = rows.select(dimension, deal(blocks, 1).alias("block"), "vec_id", "embedding").withColumn("part", every(parts))
    queries = rows.where("asks").select(dimension, deal(parts, 2).alias("part"), "vec_id", "embedding").withColumn("block", every(blocks))

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            held = held.sort_values("vec_id")
            lines, ids = Lines(np.stack(held["embedding"]).astype(float)), held["vec_id"].to_numpy()
            for query_id, vector in zip(asked["vec_id"], asked["embedding"], strict=True):
                vector = np.asarray(vector, float)
                found += [(query_id, i, s) for i, s in lines.nearest(vector, np.sqrt((vector ** 2).sum()), ids, query_id, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dimension", "block", "part"]
    best = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
