"""Topic browser data: relevant terms against sorting at every step, and documents with one label per text."""

import math
import random

import numpy as np

from textpulse.operators import topic_browser
from textpulse.operators import topic_models as tm
from textpulse.sources import corpus


def test_relevant_terms_equal_sorting_at_every_step(spark):
    rnd = random.Random(3)
    rows = [("fire", topic, f"t{i % 390}é" if i < 390 else f"u{i}", round(rnd.random() ** 3, 3), round(rnd.random() ** 4 + 0.001, 3))
            for topic in (0, 1) for i in range(400)] + [("flood", 0, "only", 0.5, 0.1), ("flood", 0, "unseen", 0.5, 0.0)]
    found = topic_browser.relevant_terms(spark.createDataFrame(rows, "disaster_type string, topic int, term string, weight double, share double"), 7)
    want = set()
    for kind, topic in (("fire", 0), ("fire", 1), ("flood", 0)):
        for step in range(101):
            scored = sorted((-(step / 100 * math.log(w) + (1 - step / 100) * (math.log(w) - math.log(p))), t)
                            for k, i, t, w, p in rows if (k, i) == (kind, topic) and w and p)
            want |= {(kind, topic, step, t, place + 1, round(-r, 9)) for place, (r, t) in enumerate(scored[:7])}
    assert {(*r[:5], round(r[5], 9)) for r in found.collect()} == want


def test_topic_map_keeps_distances_of_three_topics():
    found = topic_browser.topic_map(np.array([[0.5, 0.5, 0], [0.5, 0.5, 0], [0, 0, 1.0]]))
    assert np.allclose(found[0], found[1]) and math.isclose(np.linalg.norm(found[0] - found[2]) ** 2, math.log(2))


def test_documents_take_text_and_label_from_one_row(spark):
    rows = [(1, "b", "aid", "train"), (1, "a", "warning", "train"), (1, "a", "zeal", "train"), (2, "x", None, "train"), (2, "y", "aid", "train"), (3, "x", "aid", "test")]
    docs = corpus.split_documents(spark.createDataFrame(rows, "tweet_id long, tweet_text string, class_label string, split string"), "train")
    assert sorted(map(tuple, docs.collect())) == [(1, "a", "warning"), (2, "y", "aid")]


def test_likelihood_is_the_bound_of_the_model(spark):
    words = [f"w{i:02}" for i in range(30)]
    docs = spark.createDataFrame([([words[(i * j) % 30] for j in range(i % 9)],) for i in range(200)], "tokens array<string>")
    model = tm.fit_lda(docs, words, 3)
    counted = model.stages[0].transform(docs)
    found, tokens = tm.log_likelihood(tm.lda_of(model), counted)
    assert tokens == sum(i % 9 for i in range(200))
    assert abs(found / tm.lda_of(model).logLikelihood(counted) - 1) < 1e-4
