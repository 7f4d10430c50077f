"""Reproducible splits, folds and balanced samples keyed by an md5 of the id.

The hash of ``seed:id`` gives every document a fixed position that does not depend on other rows
or on partitioning, so splits stay stable as data grows. Positions inside a class come from a
distributed rank (range partitioning plus per-task offsets), so even a class holding a third of
all documents is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.keys import md5_unit_share, seeded_md5
from textpulse.operators.ranking import global_rank, group_rank

SEED = "42"


def hash_split(docs: DataFrame, train_share: float = 0.8, seed: str = SEED) -> DataFrame:
    """Add ``part`` = 'train' when the first 8 hex digits of md5(seed:id) < share·2^32, else 'test'."""
    bound = train_share * float(2 ** 32)
    return docs.withColumn("part", F.when(md5_unit_share(seed, "tweet_id") < F.lit(bound), "train").otherwise("test"))


def ordered_split(docs: DataFrame, train_share: float = 0.8, seed: str = SEED) -> DataFrame:
    """Add ``part``: 'train' for exactly the lowest share of the rows by md5(seed:id), then id, else 'test'."""
    ranked = global_rank(docs.withColumn("_h", seeded_md5(seed, "tweet_id")), [F.col("_h"), F.col("tweet_id")], "_position")
    last = F.lit(train_share * docs.count())
    return ranked.withColumn("part", F.when(F.col("_position") <= last, "train").otherwise("test")).drop("_h", "_position")


def class_positions(docs: DataFrame, seed: str = SEED) -> DataFrame:
    """Add ``position``: 1-based rank within the class by md5(seed:id), then id."""
    keyed = docs.withColumn("_h", seeded_md5(seed, "tweet_id"))
    return group_rank(keyed, ["class_label"], [F.col("_h"), F.col("tweet_id")], "position").drop("_h")


def stratified_folds(docs: DataFrame, k: int = 10, seed: str = SEED) -> DataFrame:
    """(tweet_id, class_label, fold) with fold = (position - 1) mod k within each class."""
    pos = class_positions(docs, seed)
    return pos.select("tweet_id", "class_label", ((F.col("position") - 1) % k).cast("int").alias("fold"))


def downsample(docs: DataFrame, seed: str = SEED) -> DataFrame:
    """Every class cut to the size of the smallest class, keeping the first ids by md5 order."""
    sizes = docs.groupBy("class_label").agg(F.count(F.lit(1)).alias("n"))
    m = sizes.agg(F.min("n")).first()[0]
    if m is None:
        return docs.select("tweet_id", "class_label")
    return class_positions(docs, seed).filter(F.col("position") <= m).select("tweet_id", "class_label")
