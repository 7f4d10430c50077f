"""Nearest points against brute force: equal points, far outliers, and groups without enough points."""

import math
import random

import pytest

from textpulse.operators import nearest


@pytest.mark.parametrize("cell", [nearest.CELL_POINTS, 12])
def test_nearest_points_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL_POINTS", cell)
    rnd = random.Random(7)

    def point(d):
        return [round(rnd.random(), rnd.choice([1, 3])) for _ in range(d)]

    crowd = point(3)
    points = [(i, "a", point(3)) for i in range(600)] + [(i, "a", crowd) for i in range(600, 1500)] + [(i, "b", point(1)) for i in range(90)]
    points += [(2000, "few", point(2)), (2001, "few", point(2)), (2002, "a", [500.0, -3.0, 0.0]), (2003, "a", [0.1, 0.2]), (2004, None, point(3)), (2005, "a", None)]
    queries = [(i, "a", point(3)) for i in range(200)] + [(i, "a", crowd) for i in range(200, 260)] + [(i, "b", point(1)) for i in range(300, 340)]
    queries += [(400, "few", point(2)), (401, "none", point(2)), (402, "a", [1e6, 1e6, 1e6]), (403, "a", [0.5, 0.5]), (404, "a", None), (405, None, point(3))]
    want = set()
    for q, group, at in queries:
        if at and group:
            near = sorted((math.sqrt(sum((x - y) ** 2 for x, y in zip(at, p, strict=True))), i) for i, g, p in points if g == group and p and len(p) == len(at))
            want |= {(q, i, round(d, 9), k + 1) for k, (d, i) in enumerate(near[:5])}
    schema = "id long, group string, point array<double>"
    found = nearest.nearest_points(spark.createDataFrame(queries, schema), spark.createDataFrame(points + points[:9], schema), 5)
    assert {(r[0], r[1], round(r[2], 9), r[3]) for r in found.collect()} == want
    assert nearest.nearest_points(spark.createDataFrame(queries, schema), spark.createDataFrame([], schema), 5).count() == 0
