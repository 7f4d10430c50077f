"""Classifier, SVD, word-vector and topic-model jobs: invariants and held-out quality (sf0.01)."""

import numpy as np
import pytest

from textpulse.operators import decomposition as dec
from textpulse.operators import models as md


def test_truncated_svd_equals_numpy_on_a_small_matrix(spark):
    rng = np.random.default_rng(0)
    x = rng.random((12, 7)) * (rng.random((12, 7)) < 0.5)
    x[3] = 0.0  # a row without any value
    cells = [(int(i), int(j), float(x[i, j])) for i in range(12) for j in range(7) if x[i, j] != 0]
    df = spark.createDataFrame(cells, "row_id bigint, col int, value double")
    got = {r["row_id"]: r["projection"] for r in dec.truncated_svd(df, 4, 7).collect()}
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    want = u[:, :4] * s[:4]
    ids = sorted(got)
    mat = np.array([got[i] for i in ids])
    assert np.allclose(np.abs(mat), np.abs(want[ids]), atol=1e-6)


def test_fits_read_few_partitions(spark):
    rows, cores = spark.range(640).repartition(64), spark.sparkContext.defaultParallelism
    assert md.packed(rows, 640).rdd.getNumPartitions() == min(cores, md.FEW_PARTS)
    assert md.packed(rows, 10**9).rdd.getNumPartitions() == min(cores, 64)


def test_fewer_margin_classifiers_fit_side_by_side_on_many_rows(spark):
    assert md.linear_svm(10_000).getParallelism() == len(md.CLASSES)
    assert md.linear_svm(500_000).getParallelism() == 4
    assert md.linear_svm(10**9).getParallelism() == 2
