"""Hard negatives, spelling variants and repeated passages against brute force, on small built rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from textpulse.llm import fm_index, hard_negatives, repeats, spelling


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 24))
    rows = [(i, (centres[i % 6] + rng.standard_normal(24)).tolist(), i % 5) for i in range(700)]
    rows += [(700 + i, rows[i][1], i % 4) for i in range(60)] + [(800 + i, [0.5] * 24, i % 3) for i in range(40)]
    odd = [(900, None, 1), (905, [float("nan")] * 24, 1), (910, [None] * 24, 1), (915, rows[0][1], None), (None, rows[0][1], 1),
           (920, [0.0] * 24, 0), (925, [1.0, 2.0], 0), (926, [1.0, 2.0], 0), (927, [1.0, 1.5], 1), (930, [], 1)]
    table = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("own"))
    usable = [r for r in rows + odd if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    whole, want = [(i, np.floor(256 * np.array(v)).astype(np.int64), label) for i, v, label in usable], []
    for a, v, label in whole:
        if a % 5 == 0:
            scored = sorted((-int(v @ w), i, other) for i, w, other in whole if i != a and len(w) == len(v))
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                want += [(a, positive, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(fits)]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, block_rows=300)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_sign_codes_bound_scores_and_leave_few_vectors():
    rng = np.random.default_rng(6)
    vectors = np.floor(256 * rng.standard_normal((4000, 70))).astype(np.int64)
    codes, kept = hard_negatives.SignCodes(vectors), []
    for anchor in vectors[:50]:
        low, high = codes.bounds(anchor)
        assert np.all((low <= vectors @ anchor) & (vectors @ anchor <= high))
        kept.append(hard_negatives._reaching(low, high, -np.inf, np.inf, 5).mean())
    assert np.mean(kept) < 0.05


def brute_variants(counts: dict[str, int]) -> set[tuple]:
    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    form = {}
    links = {w: [v for v in counts if near(v, w)] for w in counts}
    for w, others in links.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(links[w]), counts.get(form.get(w))))
    return rows


def test_spelling_variants_equal_brute_force(spark):
    rng, words = random.Random(3), Counter()
    for base in ("aabaa", "house", "éclair", "letters", "aaaaaa"):
        for _ in range(40):
            w = list(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(w))
                w[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é", "t"])
            words["".join(w)] += rng.choice([1, 3, 6, 20])
    occurrences = spark.createDataFrame([(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)] * 3, "word string, n int")
    found = {tuple(r) for r in spelling.spelling_variants(occurrences).collect()}
    assert found == brute_variants({w: n for w, n in words.items() if len(w) >= 5 and n >= 3})
    assert spelling.spelling_variants(occurrences.where("false")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ, don't!"), (2, None), (None, "x1y"), (3, ""), (4, "A" * 50_000)], "doc_id long, text string")
    found = Counter(tuple(r) for r in spelling.word_occurrences(docs).collect())
    assert found == Counter([(1, "it"), (1, "s"), (1, "ÉtÉ"), (1, "don"), (1, "t"), (None, "x"), (None, "y"), (4, "a" * 50_000)])


def brute_repeats(texts: list[tuple], size: int) -> Counter:
    least = {}
    for i, text in texts:
        words = (text or "").split()
        for a in range(len(words) - size + 1 if i is not None else 0):
            window = tuple(words[a:a + size])
            least[window] = min(i, least.get(window, i))
    rows = Counter()
    for i, text in texts:
        words, gone = (text or "").split(), set()
        for a in range(len(words) - size + 1 if i is not None else 0):
            if least[tuple(words[a:a + size])] < i:
                gone.update(range(a, a + size))
        rows[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    return rows


@pytest.mark.parametrize("most", [repeats.ANCHOR_PASSAGES, 3])
@pytest.mark.parametrize("size", [5, 50])
def test_repeats_equal_brute_force(spark, monkeypatch, size, most):
    """With at most three passages an anchor, the common passage is compared by whole windows."""
    monkeypatch.setattr(repeats, "ANCHOR_PASSAGES", most)
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randint(0, 300)}" for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 60, 130, 400)]
    texts = [(i, " ".join(prose(rng.randint(0, 90)) + rng.choice(shared)[rng.randint(0, 20):] + prose(rng.randint(0, 60)))) for i in range(60)]
    texts += [(100 + i, texts[i][1]) for i in range(5)] + [texts[3], (7, texts[9][1]), (None, texts[0][1]), (200, None), (201, ""), (202, " \n")]
    texts += [(i, "one line again and " * 400) for i in (203, 204)] + [(205, " ".join(shared[3] * 3)), (206, " ".join(prose(3000) + shared[4]))]
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in texts], "doc_id long, text string, start int, kept string")
    assert Counter(tuple(r) for r in repeats.remove_repeats(docs, size).collect()) == brute_repeats(texts, size)
    assert repeats.remove_repeats(docs.where("false"), size).count() == 0


def test_matches_grow_left_within_earlier_documents():
    rng = np.random.default_rng(9)
    symbols = rng.integers(1, 4, 600)
    symbols[np.append(rng.integers(0, 599, 20), 599)] = 0
    owners = np.cumsum(np.append(0, symbols[:-1] == 0)) % 7
    index = fm_index.PassageIndex(symbols, owners)
    text = "".join(map(str, symbols))
    ends = np.array([e for e in range(3, 600) if "0" not in text[e - 3:e]])
    for end, start in zip(ends, index.match_starts(ends, ends - 3), strict=True):
        occurs = lambda a: a == end or any(text.startswith(text[a:end], i) and owners[i] < owners[end - 1] for i in range(600))
        assert occurs(start) and (start == end - 3 or not occurs(start - 1))
