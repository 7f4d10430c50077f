"""Truncated SVD of a sparse document-term matrix held as a tall (doc, column, value) relation.

Randomised range finder with power iterations (Halko, Martinsson and Tropp, 2011): the matrix is
never gathered. Every pass is one distributed job over the rows; only matrices of size
``columns x (k + oversampling)`` (bounded by the vocabulary size and k) reach the driver, where
the small factorisations run with numpy.

    Y = X Ω            (per row: sparse row times the broadcast test matrix)
    repeat q times:    Y = X (Xᵀ Y)          (Xᵀ Y is a tree-aggregated sum of row outer products)
    Q = orth(Y)        (from the eigen-decomposition of the l x l Gram matrix of Y)
    B = Qᵀ X           (tree-aggregated, l x columns)
    B = Ũ S Vᵀ         (local SVD)
    U Σ = Q Ũ S        (per row)

When k equals the rank bound min(rows, columns) the range of Y is the whole row space, and the
result is the exact SVD up to rounding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sum_outer(rows, n_cols: int, width: int, value_index: int):
    """Σ over rows of x_iᵀ v_i for sparse x_i = (idx, val) and dense v_i at ``value_index``."""
    def part(it):
        acc = np.zeros((n_cols, width))
        for r in it:
            idx, val, vec = r[1], r[2], r[value_index]
            if len(idx):
                acc[idx] += np.outer(val, vec)
        yield acc
    return rows.mapPartitions(part).treeReduce(lambda a, b: a + b, depth=2)


def _orthonormaliser(y_rows, width: int, value_index: int) -> np.ndarray:
    """R⁻¹ such that Y R⁻¹ has orthonormal columns, from the Gram matrix of Y."""
    def part(it):
        acc = np.zeros((width, width))
        for r in it:
            v = r[value_index]
            acc += np.outer(v, v)
        yield acc
    gram = y_rows.mapPartitions(part).treeReduce(lambda a, b: a + b, depth=2)
    gram = (gram + gram.T) / 2.0
    # eigen-decomposition instead of a plain Cholesky keeps rank-deficient Y usable
    w, vecs = np.linalg.eigh(gram)
    keep = w > w.max() * 1e-12 if w.size and w.max() > 0 else np.zeros_like(w, dtype=bool)
    return vecs[:, keep] / np.sqrt(w[keep])


def truncated_svd(cells: DataFrame, k: int, n_cols: int, power_iterations: int = 2,
                  oversampling: int = 10, seed: int = 42) -> DataFrame:
    """Rows of U·Σ of a rank-k SVD of X, without centring.

    ``cells``: (row_id, col, value) with col in 0..n_cols-1. Returns (row_id, projection
    array<double> of length k), components ordered by decreasing singular value.
    """
    spark = cells.sparkSession
    per_row = cells.groupBy("row_id").agg(F.collect_list(F.struct("col", "value")).alias("c"))
    n_rows = per_row.count()
    k = min(k, n_cols, n_rows)
    width = min(k + oversampling, n_cols, n_rows)
    rng = np.random.default_rng(seed)
    omega = spark.sparkContext.broadcast(rng.standard_normal((n_cols, width)))

    base = per_row.rdd.map(lambda r: (
        r["row_id"],
        np.array([c["col"] for c in r["c"]], dtype=np.int64),
        np.array([c["value"] for c in r["c"]], dtype=float),
    )).persist()

    def times(mat_b):
        w = mat_b.value.shape[1]
        return base.map(lambda r: (r[0], r[1], r[2], r[2] @ mat_b.value[r[1]] if len(r[1]) else np.zeros(w)))

    y = times(omega).persist()
    for _ in range(power_iterations):
        rinv = _orthonormaliser(y, width, 3)
        rb = spark.sparkContext.broadcast(rinv)
        q = y.map(lambda r: (r[0], r[1], r[2], r[3] @ rb.value))
        z = _sum_outer(q, n_cols, rinv.shape[1], 3)  # Xᵀ Q, n_cols x width'
        zq, _ = np.linalg.qr(z)
        y_next = times(spark.sparkContext.broadcast(zq)).persist()
        y_next.count()
        y.unpersist()
        y = y_next
        width = zq.shape[1]
    rinv = _orthonormaliser(y, width, 3)
    rb = spark.sparkContext.broadcast(rinv)
    q = y.map(lambda r: (r[0], r[1], r[2], r[3] @ rb.value)).persist()
    bt = _sum_outer(q, n_cols, rinv.shape[1], 3)  # Bᵀ = Xᵀ Q, n_cols x l
    u_b, s, _ = np.linalg.svd(bt.T, full_matrices=False)
    k = min(k, s.size)
    proj = spark.sparkContext.broadcast(u_b[:, :k] * s[:k])
    out = q.map(lambda r: (int(r[0]), [float(v) for v in (r[3] @ proj.value)]))
    result = spark.createDataFrame(out, "row_id bigint, projection array<double>")
    return result
