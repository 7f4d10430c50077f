"""Streaming upsert of class labels: the current label of every post from a stream of label rows.

State per post_id is the most current row seen so far: latest labelled_at, then smallest labeller,
then smallest class_label (then confidence, so the pick is total). An older row arriving in a later
batch compares as less current and leaves the state unchanged; a re-delivered copy is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textpulse.streaming.changelog import current_rows, first_by, start_changelog

LABEL_COLUMNS = ("class_label", "confidence", "labeller", "labelled_at")


def current_label_state(labels: DataFrame) -> DataFrame:
    """Streaming state per post_id: the most current label row."""
    order = [-F.unix_micros("labelled_at"), F.col("labeller"), F.col("class_label"), F.col("confidence")]
    pick = first_by(order, [F.col("labelled_at")]).alias("cur")
    return labels.select("post_id", *LABEL_COLUMNS).groupBy("post_id").agg(pick)


def start(labels: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from the checkpoint) the current-label stream."""
    return start_changelog(current_label_state(labels), table_dir, checkpoint_dir, available_now, "current_labels")


def current_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """(post_id, class_label, confidence, labeller, labelled_at) of every post in the change log."""
    cur = current_rows(spark, table_dir, "post_id", "cur")
    return cur.select("post_id", *[F.col("cur")[c].alias(c) for c in LABEL_COLUMNS])
