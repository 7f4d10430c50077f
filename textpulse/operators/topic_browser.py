"""Data of an interactive topic browser: relevant terms at every slider position, topic sizes and a map of the topics."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELEVANT_TERMS = "disaster_type string, topic int, step int, term string, rank int, relevance double, logprob double, loglift double"


def _contenders(logprob: np.ndarray, loglift: np.ndarray, n: int) -> np.ndarray:
    """Terms that can be among the ``n`` best at some position.

    A term's relevance runs along a line from its lift to its probability. If ``n`` terms beat it at both
    ends, they beat it everywhere. From the greatest lift down, it is enough to know the ``n`` greatest
    probabilities so far. The small allowance keeps rounding on the safe side.
    """
    best, kept = np.full(n, -np.inf), []
    for i in np.argsort(-loglift, kind="stable"):
        if logprob[i] >= best[0] - 1e-9:
            kept.append(i)
        if logprob[i] > best[0]:
            best[0] = logprob[i]
            best.sort()
    return np.array(kept, int)


def relevant_terms(weights: DataFrame, n: int = 30, steps: int = 100) -> DataFrame:
    """The ``n`` most relevant terms of each topic at every step of the slider, ties by term.

    ``weights`` has disaster_type, topic, term, weight (the term's share in the topic) and share (its share in the
    documents of the type). Relevance is ``a * ln(weight) + (1 - a) * ln(weight / share)`` with ``a = step / steps``.
    """
    def rank(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("term", key=lambda t: t.str.encode("utf-8"))
        logprob = np.log(rows["weight"].to_numpy())
        loglift = logprob - np.log(rows["share"].to_numpy())
        at = np.sort(_contenders(logprob, loglift, n))
        terms, logprob, loglift, out = rows["term"].to_numpy()[at], logprob[at], loglift[at], []
        for step in range(steps + 1):
            relevance = step / steps * logprob + (1 - step / steps) * loglift
            best = np.argsort(-relevance, kind="stable")[:n]
            out.append(pd.DataFrame({"step": step, "term": terms[best], "rank": np.arange(1, len(best) + 1), "relevance": relevance[best],
                                     "logprob": logprob[best], "loglift": loglift[best]}))
        found = pd.concat(out)
        found.insert(0, "topic", rows["topic"].iloc[0])
        found.insert(0, "disaster_type", rows["disaster_type"].iloc[0])
        return found

    return weights.where("weight > 0 and share > 0").groupBy("disaster_type", "topic").applyInPandas(rank, RELEVANT_TERMS)


def topic_shares(mixtures: DataFrame) -> DataFrame:
    """(disaster_type, topic, share): the part of a type's words that each topic explains.

    ``mixtures`` has disaster_type, mixture and n_words of each document.
    """
    parts = mixtures.select("disaster_type", "n_words", F.posexplode("mixture").alias("topic", "weight"))
    words = parts.groupBy("disaster_type", "topic").agg(F.sum(F.col("weight") * F.col("n_words")).alias("words"))
    total = mixtures.groupBy("disaster_type").agg(F.sum("n_words").alias("total"))
    return words.join(total, "disaster_type").where("total > 0").select("disaster_type", "topic", (F.col("words") / F.col("total")).alias("share"))


def topic_map(topics: np.ndarray) -> np.ndarray:
    """Two coordinates for each row of term shares, so that distances come near the Jensen-Shannon distances of the topics."""
    def entropy(p: np.ndarray) -> np.ndarray:
        return -np.where(p > 0, p * np.log(np.where(p > 0, p, 1)), 0).sum(-1)

    middle = (topics[:, None] + topics[None]) / 2
    squares = np.maximum(entropy(middle) - (entropy(topics)[:, None] + entropy(topics)[None]) / 2, 0)
    centred = np.eye(len(topics)) - 1 / len(topics)
    values, vectors = np.linalg.eigh(-centred @ squares @ centred / 2)
    found = (vectors * np.sqrt(np.maximum(values, 0)))[:, ::-1][:, :2]
    return np.pad(found, ((0, 0), (0, 2 - found.shape[1])))
