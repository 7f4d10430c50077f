"""Hard negatives: rows of other labels that lie almost as near to an anchor as its positives.

Vectors are scaled to whole numbers, so all scores are exact. A block of vectors is kept as one-bit
codes: the signs of the rotated vector, with the vector's alignment to them, then the signs of what
that leaves after another rotation, and so on. Popcounts of these codes against the bits of an anchor estimate its score with
every vector. By Cauchy-Schwarz the true score differs from the estimate by at most the anchor's length
times the length of the last rest. Only vectors whose interval can reach the result are scored.

Vectors and anchors are dealt into blocks of bounded size, and each pair of blocks is one group of a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.sources.tables import new_output_dir, write_parquet

# Codes per vector: each leaves about 0.6 of the length that the one before left. Bits per component of an anchor.
CODES = 6
ANCHOR_BITS = 7
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 32768


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    filled = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(filled, axis=1).view(np.uint64)


class SignCodes:
    """One-bit codes of whole-number vectors, with bounds of their inner products."""

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        self.vectors, self.codes, self.aligned = vectors, [], []
        self.rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]
        rest = vectors.astype(float)
        for _ in range(CODES):
            rest = rest @ self.rotation
            signs, aligned = rest >= 0, np.abs(rest).mean(1)
            self.codes.append(_packed(signs))
            self.aligned.append(aligned)
            rest = rest - np.where(signs, aligned[:, None], -aligned[:, None])
        # The last term covers the rounding of the floating-point numbers.
        self.rest = np.linalg.norm(rest, axis=1) + 1e-9 * np.linalg.norm(vectors.astype(float), axis=1)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each vector can have with an anchor."""
        turned, top = anchor.astype(float), (1 << ANCHOR_BITS) - 1
        estimate, reach = np.zeros(len(self.vectors)), np.linalg.norm(turned) * self.rest
        for codes, aligned in zip(self.codes, self.aligned, strict=True):
            turned = turned @ self.rotation
            low = turned.min()
            step = (turned.max() - low) / top or 1.0
            whole = np.rint((turned - low) / step).astype(np.int64)
            planes = _packed((whole >> np.arange(ANCHOR_BITS)[:, None] & 1).astype(bool))
            ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
            summed = sum(np.bitwise_count(codes & plane).sum(1, dtype=np.int64) << b for b, plane in enumerate(planes))
            near = low + step * whole
            estimate += aligned * (2 * (low * ones + step * summed) - near.sum())
            reach += aligned * np.abs(turned - near).sum()
        return estimate - reach, estimate + reach


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _reaching(low: np.ndarray, high: np.ndarray, least: float, most: float, k: int) -> np.ndarray:
    """Which intervals can be among the ``k`` greatest values from ``least`` to ``most``."""
    certain = low[(low >= least) & (high <= most)]
    if len(certain) >= k:
        least = np.partition(certain, -k)[-k]
    return (high >= least) & (low <= most)


def _nearest_alike(held: pd.DataFrame, asked: pd.DataFrame, k: int) -> Iterator[tuple]:
    """The ``k`` best rows of a block with each anchor's label: (anchor_id, label, vector, positive_id, positive_score)."""
    groups = dict(list(held.groupby("label")))
    for label, anchors in asked.groupby("label"):
        if label in groups:
            ids, codes = groups[label]["vec_id"].to_numpy(), SignCodes(np.stack(groups[label]["vector"]))
            for anchor_id, vector in zip(anchors["vec_id"], anchors["vector"], strict=True):
                low, high = codes.bounds(vector)
                other = np.flatnonzero(ids != anchor_id)
                found = other[_reaching(low[other], high[other], -np.inf, np.inf, k)]
                scores = codes.vectors[found] @ vector
                for i in _best(scores, ids[found], k):
                    yield anchor_id, label, vector, ids[found[i]], scores[i]


def _nearest_below(held: pd.DataFrame, asked: pd.DataFrame, k: int, band: tuple[int, int]) -> Iterator[tuple]:
    """The ``k`` best rows of other labels in each positive's band: (anchor_id, positive_id, positive_score, negative_id, negative_score)."""
    ids, labels, codes = held["vec_id"].to_numpy(), held["label"].to_numpy(), SignCodes(np.stack(held["vector"]))
    for row in asked.itertuples():
        low, high = codes.bounds(row.vector)
        ranges = [(-(-band[0] * p["positive_score"] // 100), band[1] * p["positive_score"] // 100) for p in row.positives]
        other = np.flatnonzero(labels != row.label)
        low, high = low[other], high[other]
        found = other[np.logical_or.reduce([_reaching(low, high, least, most, k) for least, most in ranges])]
        scores = codes.vectors[found] @ row.vector
        for p, (least, most) in zip(row.positives, ranges, strict=True):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_best(scores[inside], ids[found[inside]], k)]:
                yield row.vec_id, p["positive_id"], p["positive_score"], ids[found[i]], scores[i]


def _search(data: DataFrame, blocks: int, anchors: DataFrame, parts: int, find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``find`` on every pair of a block of vectors and a block of anchors of the same dimension."""
    names = [column.split()[0] for column in schema.split(", ")]
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dimension, keys = F.size("vector"), ["dimension", "block", "part"]
    data = data.withColumn("dimension", dimension).withColumn("block", deal(blocks, 1)).withColumn("part", every(parts))
    anchors = anchors.withColumn("dimension", dimension).withColumn("part", deal(parts, 2)).withColumn("block", every(blocks))

    def run(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(find(held, asked) if len(held) and len(asked) else [], columns=names, dtype=object)

    return data.groupBy(*keys).cogroup(anchors.groupBy(*keys)).applyInPandas(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95),
                   scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Components become floor(scale * x),
    and a score is the inner product of two such vectors, which must fit 64 bits. An anchor's positives are the
    ``positives`` best other rows of its label. Its negatives are the best ``negatives`` rows of other labels
    whose score lies between the two percentages ``band`` of the positive's score. Ties go to the smaller
    vec_id. Rows without id, label or vector, or with a component that isn't a finite number, take no part.
    Repeated rows count once, and vectors of different lengths never meet.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    folder = new_output_dir(vectors.sparkSession, "hard-negatives")
    rows = write_parquet(vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        "vec_id", "label", whole.alias("vector"), is_anchor.alias("asks")).distinct(), f"{folder}/vectors")
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, parts = max(1, -(-n // block_rows)), max(1, -(-asking // BLOCK_ANCHORS))
    data, anchors = rows.drop("asks"), rows.where("asks").drop("asks")

    label = f"label {rows.schema['label'].dataType.simpleString()}"
    alike = _search(data, blocks, anchors, parts, lambda held, asked: _nearest_alike(held, asked, positives),
                    f"vec_id long, {label}, vector array<long>, positive_id long, positive_score long")
    best = Window.partitionBy("vec_id", "label", "vector").orderBy(F.desc("positive_score"), "positive_id")
    chosen = write_parquet(alike.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).groupBy(
        "vec_id", "label", "vector").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), f"{folder}/positives")

    below = _search(data, blocks, chosen, parts, lambda held, asked: _nearest_below(held, asked, negatives, band),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return below.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
