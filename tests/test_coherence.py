"""Window counts and C_v coherence against every window written out."""

import random

import numpy as np

from textpulse.operators import coherence


def test_common_windows_equal_all_windows_written_out():
    rnd = random.Random(7)
    for n_words in (1, 5, 9, 10, 11, 40, 9000):
        words = [rnd.choice("abc" + "-" * (5 if n_words < 100 else 40)) for _ in range(n_words)]
        terms = sorted(set(words) - {"-"})
        if terms:
            windows = [set(words[s:s + 10]) for s in range(max(n_words - 9, 1))]
            want = [[sum(w in held and v in held for held in windows) for v in terms] for w in terms]
            places = [np.flatnonzero(np.array(words) == t) for t in terms]
            assert coherence.common_windows(places, n_words, 10).tolist() == want


def test_coherence_of_odd_keyword_lists(spark):
    docs = spark.createDataFrame([("fire", 1, ["smoke", "wind"]), ("fire", 2, ["smoke", "wind"]), ("fire", 3, ["rain"]), ("fire", 4, []), ("flood", 5, ["rain"])],
                                 "disaster_type string, tweet_id long, tokens array<string>")
    keywords = spark.createDataFrame([("fire", 0, "Smoke"), ("fire", 0, "smoke"), ("fire", 0, "wind"), ("fire", 1, "unseen"), ("flood", 0, "rain"), ("quake", 0, "x")],
                                     "disaster_type string, topic int, term string")
    found = {tuple(r[:3]): r[3] for r in coherence.cv_coherence(docs, keywords).collect()}
    assert set(found) == {("fire", 0, 2), ("fire", 1, 0), ("flood", 0, 1), ("quake", 0, 0)}
    assert abs(found["fire", 0, 2] - 1) < 1e-9 and abs(found["flood", 0, 1] - 1) < 1e-9 and found["fire", 1, 0] is None and found["quake", 0, 0] is None
    assert coherence.cv_coherence(docs.limit(0), keywords.limit(0)).count() == 0
