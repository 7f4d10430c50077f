"""Disaster types, Gaussian naive Bayes and merged phrases."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from textpulse.plans import text_jobs
from textpulse.sources.tables import read_table


def test_phrases_merge_from_the_left(spark):
    words = spark.createDataFrame([(0, ["a", "b", "c", "a", "b"]), (1, ["b", "a"]), (2, []), (3, ["b", "c"]), (4, ["a", "a", "a"])],
                                  "row long, words array<string>")
    phrases = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "a")], "token_a string, token_b string")
    found = {tuple(r["words"]): r["tokens"][len(r["words"]):] for r in text_jobs.with_phrases(words, phrases).collect()}
    assert found == {("a", "b", "c", "a", "b"): ["a_b", "c", "a_b"], ("b", "a"): ["b", "a"], (): [], ("b", "c"): ["b_c"],
                     ("a", "a", "a"): ["a_a", "a"]}


def test_phrase_tokens_keep_every_text(spark, sf001):
    rows = text_jobs.phrase_tokens(spark, sf001)
    assert rows.count() == read_table(spark, sf001, "event_posts").where("tweet_text is not null").count()
    rest = rows.select("words", F.expr("slice(tokens, size(words) + 1, size(tokens))").alias("merged"))
    assert rest.where("array_join(words, '_') != array_join(merged, '_')").isEmpty()
    assert rest.where("exists(words, w -> length(w) < 3 or w rlike '[0-9]' or w != lower(w))").isEmpty()
