"""Random forests over sparse features, grown one level at a time.

A training row keeps only its non-zero features, so memory grows with the words of the texts and not with the
vocabulary. For every level, the tasks count the classes of their rows by node, feature and range of values. Spark
adds up the counts and finds each node's best split. The driver holds the nodes alone.

Each tree draws its rows with replacement, and each node considers about the square root of all features. Both draws
follow from the seed and the rows' ids, so the partitioning does not change the forest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges of values that a split can tell apart; the first holds 0 alone.
RANGES = 32
# Cells of the dense block in which rows are looked up.
BLOCK_CELLS = 1 << 24
# Counts that a task collects before it adds up equal keys.
PENDING = 4_000_000
NODES_PER_GROUP = 64
# Chances that a row is drawn at most 0, 1, 2, ... times.
DRAWS = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


@dataclass
class Nodes:
    """Nodes of all trees, the roots first. Values above ``cut`` lead to ``child + 1``, others to ``child``; a leaf leads to itself."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    counts: np.ndarray

    @staticmethod
    def leaves(first: int, counts: np.ndarray) -> Nodes:
        n = len(counts)
        return Nodes(np.zeros(n, np.int32), np.full(n, RANGES, np.int32), np.arange(first, first + n, dtype=np.int32), counts)

    def with_leaves(self, counts: np.ndarray) -> Nodes:
        new = Nodes.leaves(len(self.child), counts)
        return Nodes(*(np.concatenate([getattr(self, c), getattr(new, c)]) for c in ("feature", "cut", "child", "counts")))

    def reached(self, block: np.ndarray, tree: int, steps: int) -> np.ndarray:
        """The node of a tree that each row of the block reaches."""
        node, rows = np.full(len(block), tree, np.int32), np.arange(len(block))
        for _ in range(steps):
            node = self.child[node] + (block[rows, self.feature[node]] > self.cut[node])
        return node


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers, the same for the same input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(n: int, seed: int) -> np.ndarray:
    return _mixed((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


def _entries(features: str) -> tuple[Column, Column]:
    """Positions and values of a vector column's entries."""
    vector = F.unwrap_udt(F.col(features))
    return F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i)), vector["values"]


def _blocks(sizes: np.ndarray, index: np.ndarray, ranges: np.ndarray, width: int) -> Iterator[tuple]:
    """Rows in dense blocks: (slice of the rows, block, row of each entry, slice of the entries)."""
    ends, step = np.concatenate([[0], np.cumsum(sizes)]), max(1, BLOCK_CELLS // width)
    for first in range(0, len(sizes), step):
        rows = slice(first, min(first + step, len(sizes)))
        part = slice(ends[rows.start], ends[rows.stop])
        row = np.repeat(np.arange(rows.stop - rows.start), sizes[rows])
        block = np.zeros((rows.stop - rows.start, width), np.uint8)
        block[row, index[part]] = ranges[part]
        yield rows, block, row, part


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(at, np.concatenate(counts), len(unique)).astype(np.int64)


def _level_counts(nodes: Nodes, trees: int, level: int, unsettled: np.ndarray, width: int, seed: int):
    """Function that counts rows by (node, feature, range, class), as one number; feature ``width`` stands for all rows."""
    classes = nodes.counts.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_seeds = _numbers(trees, seed)
        of_node = (_numbers(len(nodes.child), seed + 1) >> np.uint64(32)).astype(np.uint32)
        of_feature = (_numbers(width, seed + 2) >> np.uint64(32)).astype(np.uint32)
        considered = np.uint32(min(2**32 - 1, 2**32 / np.sqrt(width)))
        keys, counts, pending = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            ids = batch.column("id").to_numpy().view(np.uint64)
            label = batch.column("label").to_numpy().astype(np.int64)
            sizes = batch.column("index").value_lengths().to_numpy()
            index, ranges = (batch.column(c).flatten().to_numpy() for c in ("index", "range"))
            for rows, block, row, part in _blocks(sizes, index, ranges, width):
                own_index, own_range, own_label = index[part].astype(np.int64), ranges[part].astype(np.int64), label[rows]
                drawn_feature = of_feature[own_index]
                for tree in range(trees):
                    draw = (_mixed(ids[rows] ^ tree_seeds[tree]) >> np.uint64(11)) / 2.0**53
                    times = np.searchsorted(DRAWS, draw, side="right")
                    node = nodes.reached(block, tree, level)
                    times[~unsettled[node]] = 0
                    live = np.flatnonzero(times)
                    if not len(live):
                        continue
                    start = node.astype(np.int64) * (width + 1)
                    lot = (of_node[node][row] ^ drawn_feature) * np.uint32(0x9E3779B1)
                    chosen = np.flatnonzero((lot ^ (lot >> np.uint32(15))) * np.uint32(0x85EBCA77) < considered)
                    chosen = chosen[(times[row[chosen]] > 0) & (own_range[chosen] > 0)]
                    at = row[chosen]
                    keys += [(start[live] + width) * RANGES * classes + own_label[live],
                             ((start[at] + own_index[chosen]) * RANGES + own_range[chosen]) * classes + own_label[at]]
                    counts += [times[live], times[at]]
                    pending += len(live) + len(at)
                if pending > PENDING:
                    key, n = _added_up(keys, counts)
                    keys, counts, pending = [key], [n], 0
        key, n = _added_up(keys, counts)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])
    return count


def _best_splits(width: int, classes: int):
    """Function that finds the split of each node that lowers the Gini impurity most; feature -1 if none does."""
    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        key, n = pdf["key"].to_numpy(), pdf["n"].to_numpy().astype(float)
        key, label = np.divmod(key, classes)
        pair, value = np.divmod(key, RANGES)
        whole = pair % (width + 1) == width
        nodes, at = np.unique(pair[whole] // (width + 1), return_inverse=True)
        total = np.zeros((len(nodes), classes))
        total[at, label[whole]] = n[whole]
        pairs, at = np.unique(pair[~whole], return_inverse=True)
        hist = np.zeros((len(pairs), RANGES, classes))
        hist[at, value[~whole], label[~whole]] = n[~whole]
        owner = np.searchsorted(nodes, pairs // (width + 1))
        hist[:, 0] = total[owner] - hist.sum(axis=1)
        left = hist.cumsum(axis=1)[:, :-1]
        right = total[owner][:, None] - left

        def purity(x):
            return (x**2).sum(axis=-1) / np.maximum(x.sum(axis=-1), 1.0)
        gain = purity(left) + purity(right) - purity(total)[owner][:, None]
        cut = gain.argmax(axis=1)
        top = gain[np.arange(len(pairs)), cut]
        order = np.lexsort((pairs, -top, owner))
        split, first = np.unique(owner[order], return_index=True)
        chosen = order[first]
        useful = top[chosen] > 1e-9 * total[split].sum(axis=1)
        split, chosen = split[useful], chosen[useful]
        feature, cuts, lower = np.full(len(nodes), -1), np.zeros(len(nodes), int), np.zeros_like(total)
        feature[split], cuts[split], lower[split] = pairs[chosen] % (width + 1), cut[chosen], left[chosen, cut[chosen]]
        return pd.DataFrame({"node": nodes, "feature": feature, "cut": cuts, "total": list(total), "lower": list(lower)})
    return best


class SparseForest(Estimator):
    """Random forest for non-negative ``features``, an indexed ``label`` with its classes as metadata, and a unique ``id_col``."""

    def __init__(self, trees: int, depth: int, seed: int, id_col: str):
        super().__init__()
        self.trees, self.depth, self.seed, self.id_col = trees, depth, seed, id_col

    def _fit(self, dataset: DataFrame) -> SparseForestModel:
        classes = len(dataset.schema["label"].metadata["ml_attr"]["vals"])
        index, value = _entries("features")
        rows = dataset.select(F.xxhash64(self.id_col).alias("id"), F.col("label").cast("int").alias("label"), index.alias("index"),
                              value.alias("value"), F.unwrap_udt("features")["size"].alias("size")).persist()
        shares = [F.lit(i / (RANGES - 1)) for i in range(1, RANGES - 1)]
        found = rows.select(F.explode("value").alias("v")).where("v > 0").agg(F.percentile_approx("v", F.array(*shares)).alias("q")).first()["q"]
        cuts = np.unique([0.0, *(found or [])])
        width = rows.agg(F.max(F.coalesce("size", F.size("value")))).first()[0] or 1

        @F.pandas_udf("array<tinyint>")
        def ranges(values: pd.Series) -> pd.Series:
            return values.map(lambda v: np.searchsorted(cuts, v).astype(np.int8))
        ranged = rows.select("id", "label", "index", ranges("value").alias("range")).persist()

        nodes, unsettled = Nodes.leaves(0, np.zeros((self.trees, classes))), np.ones(self.trees, bool)
        for level in range(self.depth):
            counts = ranged.mapInArrow(_level_counts(nodes, self.trees, level, unsettled, width, self.seed), "key long, n long")
            group = F.floor(F.col("key") / F.lit((width + 1) * RANGES * classes * NODES_PER_GROUP))
            splits = counts.groupBy("key").agg(F.sum("n").alias("n")).groupBy(group).applyInPandas(
                _best_splits(width, classes), "node int, feature int, cut int, total array<double>, lower array<double>")
            best = splits.toPandas().sort_values("node")
            if level == 0 and len(best):
                nodes.counts[best["node"]] = np.stack(best["total"])
            best = best[best["feature"] >= 0]
            if best.empty:
                break
            lower, total = np.stack(best["lower"]), np.stack(best["total"])
            before, at = len(nodes.child), best["node"].to_numpy()
            nodes = nodes.with_leaves(np.stack([lower, total - lower], axis=1).reshape(-1, classes))
            nodes.feature[at], nodes.cut[at] = best["feature"], best["cut"]
            nodes.child[at] = before + 2 * np.arange(len(at))
            unsettled = (np.arange(len(nodes.child)) >= before) & ((nodes.counts > 0).sum(axis=1) > 1)
        ranged.unpersist()
        rows.unpersist()
        return SparseForestModel(nodes, cuts, self.trees, self.depth, width)


class SparseForestModel(Model, MLWritable, MLReadable):
    """Adds ``probability``, the mean of the class shares in the leaves that a row reaches."""

    def __init__(self, nodes: Nodes, cuts: np.ndarray, trees: int, depth: int, width: int):
        super().__init__()
        self.nodes, self.cuts, self.trees, self.depth, self.width = nodes, cuts, trees, depth, width

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes, cuts, trees, depth, width = self.nodes, self.cuts, self.trees, self.depth, self.width
        shares = nodes.counts / np.maximum(nodes.counts.sum(axis=1, keepdims=True), 1.0)

        @F.pandas_udf("array<double>")
        def chances(index: pd.Series, value: pd.Series) -> pd.Series:
            sizes = index.map(len).to_numpy(dtype=np.int64)
            flat = np.concatenate([np.zeros(0, np.int32), *index])
            ranges = np.searchsorted(cuts, np.concatenate([np.zeros(0), *value]))
            out = np.zeros((len(sizes), shares.shape[1]))
            for rows, block, _, _ in _blocks(sizes, flat, ranges, width):
                for tree in range(trees):
                    out[rows] += shares[nodes.reached(block, tree, depth)]
            return pd.Series(list(out / np.maximum(out.sum(axis=1, keepdims=True), 1e-300)))
        return dataset.withColumn("probability", array_to_vector(chances(*_entries("features"))))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: SparseForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m, nodes = self.model, self.model.nodes
        settings = {"cuts": m.cuts.tolist(), "trees": m.trees, "depth": m.depth, "width": m.width}
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata={"forest": settings})
        table = pa.table({"node": np.arange(len(nodes.child)), "feature": nodes.feature, "cut": nodes.cut, "child": nodes.child,
                          "counts": pa.array(list(nodes.counts))})
        self.sparkSession.createDataFrame(table).write.parquet(os.path.join(path, "nodes"))


class _ForestReader(MLReader):
    def load(self, path: str) -> SparseForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(os.path.join(path, "nodes")).toPandas().sort_values("node")
        nodes = Nodes(*(table[c].to_numpy() for c in ("feature", "cut", "child")), np.stack(table["counts"]))
        settings = metadata["forest"]
        model = SparseForestModel(nodes, np.array(settings["cuts"]), settings["trees"], settings["depth"], settings["width"])
        model._resetUid(metadata["uid"])
        return model
