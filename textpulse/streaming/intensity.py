"""Streaming intensity: distinct posts per 8-hour bucket and search kind from a stream of fetches.

A post is fetched by several search windows; it counts once, in the bucket of its creation time
and the kind of its first fetch (earliest fetched_at, then smallest search_kind). The stream keeps
one state row per post (its first fetch so far); the counts are an aggregation over the current
per-post rows of the change log, so a fetch arriving late only moves a post if it is earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.functions.keys import floor_hours
from textpulse.streaming.changelog import current_rows, first_by, start_changelog


def first_fetch_state(fetches: DataFrame) -> DataFrame:
    """Streaming state per post_id: the first fetch's (fetched_at, search_kind, created_at)."""
    order = [F.col("fetched_at"), F.col("search_kind"), F.col("created_at").isNull()]
    pick = first_by(order, [F.col("created_at")]).alias("first")
    return fetches.select("post_id", "fetched_at", "search_kind", "created_at").groupBy("post_id").agg(pick)


def start(fetches: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from the checkpoint) the per-post first-fetch stream."""
    return start_changelog(first_fetch_state(fetches), table_dir, checkpoint_dir, available_now,
                           "first_fetch_per_post")


def bucket_counts(spark: SparkSession, table_dir: str, hours: int = 8) -> DataFrame:
    """(bucket, search_kind, n_posts) over the current first fetch of every post with a creation time."""
    first = current_rows(spark, table_dir, "post_id", "first")
    posts = first.select(F.col("first.created_at").alias("created_at"), F.col("first.search_kind").alias("search_kind"))
    return posts.filter(F.col("created_at").isNotNull()).groupBy(
        floor_hours("created_at", hours).alias("bucket"), "search_kind").agg(F.count(F.lit(1)).alias("n_posts"))
