"""Exact nearest neighbours among many points of few dimensions.

The points of each group are cut into cells by a k-d tree over a bounded sample. A query first searches its
own cell, which gives a radius that holds enough neighbours. Then it searches only the cells that reach into
this radius. Equal points count as one with their smallest ids, so a crowd on one spot costs no more than
a single point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.topk import top_k_per_group
from textpulse.sources.tables import new_output_dir, write_parquet

# Points of a cell on average, and most points of a group that its tree is built from.
CELL_POINTS = 2000
SAMPLE_POINTS = 50_000
# Queries that are compared with a cell at once.
CHUNK = 256


class Cells:
    """A k-d tree whose leaves hold at least ``least`` of the points it is built from."""

    def __init__(self, points: np.ndarray, size: int, least: int):
        self.nodes, self.low, self.high = [], [], []
        self._split(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf), max(size, 2 * least), least)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, size: int, least: int) -> int:
        """Add the node of these points; leaves have negative numbers."""
        if len(points) > size:
            for axis in np.argsort(-np.ptp(points, axis=0), kind="stable"):
                cut = np.median(points[:, axis])
                left = points[:, axis] < cut
                if min(left.sum(), (~left).sum()) >= least:
                    node, upper, lower = len(self.nodes), high.copy(), low.copy()
                    upper[axis] = lower[axis] = cut
                    self.nodes.append((axis, cut, 0, 0))
                    self.nodes[node] = (axis, cut, self._split(points[left], low, upper, size, least),
                                        self._split(points[~left], lower, high, size, least))
                    return node
        self.low.append(low)
        self.high.append(high)
        return -len(self.low)

    def own(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.full(len(points), 0 if self.nodes else -1)
        while len(open_ := np.flatnonzero(node >= 0)):
            axis, cut, left, right = (np.array(x)[node[open_]] for x in zip(*self.nodes, strict=True))
            node[open_] = np.where(points[open_, axis] < cut, left, right)
        return -node - 1

    def within(self, point: np.ndarray, radius: float) -> np.ndarray:
        """The cells that reach into a ball; the allowance covers rounding."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero(np.sqrt((gap ** 2).sum(1)) <= radius * (1 + 1e-9) + 1e-12)


def _closest(points: pd.DataFrame, asked: pd.DataFrame, k: int) -> Iterator[tuple]:
    """(spot, id, distance) of the ``k`` points of a cell that are nearest to each query, ties to smaller ids."""
    ids = np.concatenate(points["ids"].to_numpy())
    held = np.repeat(np.stack(points["point"]), points["ids"].map(len), axis=0)
    for start in range(0, len(asked), CHUNK):
        part = asked.iloc[start:start + CHUNK]
        queries, squares = np.stack(part["point"]), np.zeros((len(part), len(held)))
        for axis in range(held.shape[1]):
            squares += (queries[:, axis, None] - held[None, :, axis]) ** 2
        for spot, distance in zip(part["spot"], np.sqrt(squares), strict=True):
            near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(distance) > k else np.arange(len(distance))
            for i in near[np.lexsort((ids[near], distance[near]))[:k]]:
                yield spot, ids[i], distance[i]


def nearest_points(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points of each query's group by Euclidean distance: query_id, id, distance, rank from 1.

    Both tables have id, group (text) and point (array of doubles). Ties go to the smaller id. Queries of groups with
    fewer points get those, and none if there are none. Points of different lengths never meet; null points take no part.
    """
    folder, keys = new_output_dir(queries.sparkSession, "nearest-points"), ["group", "dimension", "cell"]
    usable = F.col("point").isNotNull() & F.forall("point", lambda x: x.isNotNull()) & (F.size("point") > 0) & F.col("group").isNotNull()
    points, queries = (t.where(usable).select("id", "group", F.size("point").alias("dimension"), "point") for t in (points, queries))
    first = top_k_per_group(points.distinct(), ["group", "dimension", "point"], [F.col("id")], k)
    points = write_parquet(first.groupBy("group", "dimension", "point").agg(F.sort_array(F.collect_list("id")).alias("ids")), f"{folder}/points")
    queries = write_parquet(queries.withColumn("spot", F.xxhash64("point")), f"{folder}/queries")

    sizes = points.groupBy("group", "dimension").agg(F.count(F.lit(1)).alias("n"))
    share = F.least(F.lit(1.0), SAMPLE_POINTS / F.col("n"))
    drawn = points.join(sizes, ["group", "dimension"]).where(F.pmod(F.xxhash64("point"), F.lit(1 << 20)) < share * (1 << 20))
    trees = {}
    for (group, dimension), rows in drawn.select("group", "dimension", "point", "n").toPandas().groupby(["group", "dimension"]):
        trees[group, dimension] = Cells(np.stack(rows["point"]), int(CELL_POINTS * len(rows) / rows["n"].iloc[0]), k)
    sent = queries.sparkSession.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby(["group", "dimension"]):
                # A group without a tree has no points, or so few that none was drawn: one cell holds them.
                tree = sent.value.get(name)
                yield rows.assign(cell=tree.own(np.stack(rows["point"])) if tree else 0)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tree = map(sent.value.get, zip(batch["group"], batch["dimension"], strict=True))
            cells = [t.within(p, r) if t else np.zeros(0, int) for t, p, r in zip(tree, batch["point"], batch["radius"], strict=True)]
            row, other = np.repeat(np.arange(len(batch)), [len(c) for c in cells]), np.concatenate([np.zeros(0, int), *cells])
            new = other != batch["cell"].to_numpy()[row]
            yield batch.iloc[row[new]].assign(cell=other[new])[["group", "dimension", "cell", "spot", "point"]].reset_index(drop=True)

    def search(asked: DataFrame) -> DataFrame:
        def run(key: tuple, held: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            found = list(_closest(held, rows, k)) if len(held) and len(rows) else []
            return pd.DataFrame([(*key[:2], *f) for f in found], columns=["group", "dimension", "spot", "id", "distance"])
        return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(run, "group string, dimension int, spot long, id long, distance double")

    held = write_parquet(points.mapInPandas(deal, "group string, dimension int, point array<double>, ids array<long>, cell int"), f"{folder}/cells")
    spots = queries.select("group", "dimension", "spot", "point").dropDuplicates(["group", "dimension", "spot"])
    spots = write_parquet(spots.mapInPandas(deal, "group string, dimension int, spot long, point array<double>, cell int"), f"{folder}/spots")
    near = write_parquet(search(spots), f"{folder}/near")
    radius = near.groupBy("group", "dimension", "spot").agg(F.max("distance").alias("radius"))
    wider = spots.join(radius, ["group", "dimension", "spot"]).mapInPandas(
        spread, "group string, dimension int, cell int, spot long, point array<double>")
    best = top_k_per_group(near.unionByName(search(wider)), ["group", "dimension", "spot"], [F.col("distance"), F.col("id")], k, salts=1)
    return queries.select(F.col("id").alias("query_id"), "group", "dimension", "spot").join(best, ["group", "dimension", "spot"]).select(
        "query_id", "id", "distance", F.col("rank").cast("int").alias("rank"))
