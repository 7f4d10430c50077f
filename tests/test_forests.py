"""Random forests over sparse features: the rows they keep, their splits, and saved models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from textpulse.operators import forests
from textpulse.operators import models as md

CLASSES = ("calm", "storm", "wind")


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up documents over 10,000 terms: term 7 means storm, a heavy term 9 means wind, a light one calm."""
    rng = np.random.default_rng(5)
    data = []
    for i in range(600):
        terms = {int(t): float(w) for t, w in zip(rng.integers(10, 10_000, 12), rng.uniform(0.1, 0.9, 12), strict=True)}
        kind = CLASSES[i % 3]
        terms |= {7: 0.5} if kind == "storm" else {9: 0.8 if kind == "wind" else 0.2}
        data.append((i, kind, Vectors.sparse(10_000, terms)))
    return md.with_label_index(spark.createDataFrame(data, ["doc", "class_label", "features"]), CLASSES).persist()


def test_a_row_is_counted_by_its_own_terms_alone(rows):
    """At the root, each tree sends at most one count for a row and one for each of its terms."""
    nodes = forests.Nodes.leaves(0, np.zeros((4, 3)))
    index, value = forests._entries("features")
    kept = rows.select(F.xxhash64("doc").alias("id"), F.col("label").cast("int").alias("label"), index.alias("index"),
                       F.transform(value, lambda _: F.lit(1).cast("tinyint")).alias("range"))
    assert kept.agg(F.max(F.size("index"))).first()[0] <= 13
    counted = kept.mapInArrow(forests._level_counts(nodes, 4, 0, np.ones(4, bool), 10_000, 1), "key long, n long").toPandas()
    feature = counted["key"] // (forests.RANGES * 3) % 10_001
    drawn = counted["n"][feature == 10_000].sum()
    assert 4 * 600 * 0.85 < drawn < 4 * 600 * 1.15
    assert 0 < counted["n"][feature < 10_000].sum() < drawn


def test_best_split_is_the_one_that_separates_the_classes():
    """One node with 6 rows of two classes: feature 0 tells them apart above its first range, feature 1 does not."""
    width, classes = 2, 2

    def key(feature, value, label):
        return (feature * forests.RANGES + value) * classes + label
    counts = pd.DataFrame([(key(2, 0, 0), 3), (key(2, 0, 1), 3), (key(0, 1, 0), 3), (key(0, 5, 1), 3), (key(1, 4, 0), 1), (key(1, 4, 1), 1)],
                          columns=["key", "n"])
    best = forests._best_splits(width, classes)(counts).iloc[0]
    assert (best["node"], best["feature"], best["cut"]) == (0, 0, 1)
    assert list(best["total"]) == [3, 3] and list(best["lower"]) == [3, 0]


def test_forest_learns_and_does_not_depend_on_partitions_and_survives_saving(spark, rows, tmp_path):
    # Few features, so that nearly every tree finds the two that matter.
    small = rows.select("doc", "class_label", "label", F.unwrap_udt("features").alias("v")).rdd.map(
        lambda r: (r.doc, r.class_label, Vectors.sparse(12, {i: v for i, v in zip(r.v["indices"], r.v["values"], strict=True) if i < 12})))
    small = md.with_label_index(spark.createDataFrame(small, ["doc", "class_label", "features"]), CLASSES).persist()
    forest = md.random_forest(20, 4, "doc")
    model = Pipeline(stages=[forest]).fit(small)
    scored = md.predictions(model, small, ["doc", "class_label"], CLASSES).orderBy("doc").collect()
    assert sum(r["class_label"] == r["predicted_label"] for r in scored) > 590
    assert all(abs(sum(r["probs"]) - 1.0) < 1e-9 for r in scored)

    again = Pipeline(stages=[forest]).fit(small.repartition(5))
    assert md.predictions(again, small, ["doc", "class_label"], CLASSES).orderBy("doc").collect() == scored

    md.save(spark, model, str(tmp_path / "forest"))
    loaded = PipelineModel.load(str(tmp_path / "forest"))
    assert md.predictions(loaded, small, ["doc", "class_label"], CLASSES).orderBy("doc").collect() == scored
