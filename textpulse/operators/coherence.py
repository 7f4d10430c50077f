"""C_v coherence of keyword lists: how alike the company is that a topic's keywords keep in the texts.

Company is counted in sliding windows. A text of n words has n - 109 windows of 110 words, but what a
window holds changes only where a keyword enters or leaves. So the windows are counted in stretches,
and the work grows with the keywords found, not with the number of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 110
# Stretches of windows that are held at once.
BLOCK = 1 << 12
EPSILON = 1e-12


def common_windows(places: list[np.ndarray], n_words: int, window: int = WINDOW) -> np.ndarray:
    """Number of windows that hold both keywords, for all pairs of keywords with these (sorted) places in a text."""
    n_windows = max(n_words - window + 1, 1)
    found = np.concatenate(places)
    edges = np.unique(np.clip(np.concatenate([[0], found - window + 1, found + 1]), 0, n_windows))
    starts = edges[edges < n_windows]
    lengths = np.diff(starts, append=n_windows)
    common = np.zeros((len(places), len(places)))
    for k in range(0, len(starts), BLOCK):
        at = starts[k:k + BLOCK]
        held = np.array([np.searchsorted(p, at + window) > np.searchsorted(p, at) for p in places], float)
        common += held * lengths[k:k + BLOCK] @ held.T
    return common.astype(np.int64)


def window_counts(docs: DataFrame, keywords: DataFrame, window: int = WINDOW) -> DataFrame:
    """(disaster_type, w, v, n): windows of the type's documents that hold both keywords, w = v included.

    ``docs``: (disaster_type, tweet_id, tokens), ``keywords``: distinct (disaster_type, w).
    """
    words = docs.select("disaster_type", "tweet_id", F.size("tokens").alias("n_words"), F.posexplode("tokens").alias("at", "w"))
    found = words.join(keywords, ["disaster_type", "w"]).groupBy("disaster_type", "tweet_id", "n_words", "w").agg(
        F.array_sort(F.collect_list("at")).alias("places")).groupBy("disaster_type", "tweet_id", "n_words").agg(
        F.collect_list(F.struct("w", "places")).alias("found"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, n_words, found in zip(batch["disaster_type"], batch["n_words"], batch["found"], strict=True):
                terms = np.array([f["w"] for f in found], object)
                common = common_windows([np.asarray(f["places"], np.int64) for f in found], n_words, window)
                w, v = np.nonzero(common)
                yield pd.DataFrame({"disaster_type": kind, "w": terms[w], "v": terms[v], "n": common[w, v]})

    return found.select("disaster_type", "n_words", "found").mapInPandas(count, "disaster_type string, w string, v string, n long").groupBy(
        "disaster_type", "w", "v").agg(F.sum("n").alias("n"))


def cv_coherence(docs: DataFrame, keywords: DataFrame, window: int = WINDOW) -> DataFrame:
    """(disaster_type, topic, n_keywords, coherence) of keyword lists (disaster_type, topic, term).

    Two keywords are as close as the normalised pointwise mutual information of their windows. A keyword's
    vector holds its closeness to all keywords of the topic, and the coherence is the mean cosine between
    these vectors and their sum. Keywords that no window holds are left out; it is null without any.
    """
    terms = keywords.select("disaster_type", "topic", F.lower("term").alias("w")).distinct()
    counts = window_counts(docs, terms.select("disaster_type", "w").distinct(), window)
    totals = docs.where(F.size("tokens") > 0).groupBy("disaster_type").agg(
        F.sum(F.greatest(F.size("tokens") - (window - 1), F.lit(1))).alias("windows"))
    own = counts.where("w = v").join(totals, "disaster_type").select("disaster_type", "w", (F.col("n") / F.col("windows")).alias("p"), "windows")
    used = terms.join(own, ["disaster_type", "w"])
    # Pairs of the keywords of one topic, whose number the keyword lists bound.
    pairs = used.join(used.select("disaster_type", "topic", F.col("w").alias("v"), F.col("p").alias("q")), ["disaster_type", "topic"])
    both = F.coalesce("n", F.lit(0)) / F.col("windows")
    close = F.when(both == 1, 1.0).otherwise(F.log((both + EPSILON) / (F.col("p") * F.col("q"))) / -F.log(both + EPSILON))
    scored = pairs.join(counts, ["disaster_type", "w", "v"], "left").select("disaster_type", "topic", "w", "v", close.alias("s"))
    total = scored.groupBy("disaster_type", "topic", "v").agg(F.sum("s").alias("t"))
    cosines = scored.join(total, ["disaster_type", "topic", "v"]).groupBy("disaster_type", "topic", "w").agg(
        (F.sum(F.col("s") * F.col("t")) / F.sqrt(F.sum(F.col("s") * F.col("s")) * F.sum(F.col("t") * F.col("t")))).alias("cosine"))
    means = cosines.groupBy("disaster_type", "topic").agg(F.count(F.lit(1)).alias("n"), F.avg("cosine").alias("coherence"))
    return terms.select("disaster_type", "topic").distinct().join(means, ["disaster_type", "topic"], "left").select(
        "disaster_type", "topic", F.coalesce("n", F.lit(0)).alias("n_keywords"), "coherence")
