"""Topic-mixture operators: dominant topics, representative documents, nearest documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.operators.nearest import nearest_points


def dominant_topic(mixtures: DataFrame) -> DataFrame:
    """Topic with the largest weight rounded to 2 decimals (first on ties) and its weight to 4."""
    rounded = F.transform("mixture", lambda x: F.round(x, 2))
    pos = F.array_position(rounded, F.array_max(rounded)).cast("int")
    return mixtures.select("tweet_id", "disaster_type", (pos - 1).alias("topic"),
                           F.round(F.element_at("mixture", pos), 4).alias("contribution"))


def confident_rows(mixtures: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Documents whose largest weight exceeds the threshold, with that topic (first on ties)."""
    mx = F.array_max("mixture")
    return mixtures.filter(mx > threshold).select(
        "tweet_id", "disaster_type", (F.array_position("mixture", mx) - 1).cast("int").alias("topic"),
        mx.alias("max_weight"))


def representative_docs(mixtures: DataFrame) -> DataFrame:
    """Per (disaster_type, topic): the document with the largest weight rounded to 4 (ties: smallest id)."""
    w = mixtures.select("disaster_type", "tweet_id", F.posexplode("mixture").alias("topic", "wt")).withColumn(
        "weight", F.round("wt", 4))
    return w.groupBy("disaster_type", "topic").agg(
        F.min_by(F.struct("tweet_id", "weight"), F.struct(-F.col("weight"), F.col("tweet_id"))).alias("b")
    ).select("disaster_type", F.col("topic").cast("int").alias("topic"), "b.tweet_id", "b.weight")


def nearest_documents(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Exact k nearest candidates of the same disaster_type by Euclidean distance (ties by id).

    ``queries`` and ``candidates`` hold (tweet_id, disaster_type, mixture). Returns
    (query_id, neighbour_id, distance, rank).
    """
    points = lambda rows: rows.select(F.col("tweet_id").alias("id"), F.col("disaster_type").alias("group"), F.col("mixture").alias("point"))
    return nearest_points(points(queries), points(candidates), k).withColumnRenamed("id", "neighbour_id")
