"""The labelled training corpus: usable rows, documents and splits.

A row is *usable* when its text is not blank after trimming and its label is not null.
A *document* is one distinct ``tweet_id``; when an id has several rows, the smallest text (or the
smallest label) represents it. These picks are hash aggregations on ``tweet_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed(col: Column | str) -> Column:
    """Leading and trailing white space (Unicode aware) removed, inner text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def usable_condition() -> Column:
    return F.col("tweet_text").isNotNull() & (F.length(trimmed("tweet_text")) > 0) & F.col("class_label").isNotNull()


def usable_rows(corpus: DataFrame) -> DataFrame:
    """Rows with non-blank text and a label (repeated rows kept)."""
    return corpus.filter(usable_condition())


def text_documents(corpus: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per tweet_id with non-null text: the smallest text (and its row's extra columns)."""
    rows = corpus.filter(F.col("tweet_text").isNotNull())
    if not extra:
        return rows.groupBy("tweet_id").agg(F.min("tweet_text").alias("tweet_text"))
    pick = F.min_by(F.struct("tweet_text", *extra), F.col("tweet_text")).alias("d")
    return rows.groupBy("tweet_id").agg(pick).select(
        "tweet_id", "d.tweet_text", *[F.col("d")[c].alias(c) for c in extra])


def labelled_documents(corpus: DataFrame) -> DataFrame:
    """One row per usable tweet_id with its smallest label: (tweet_id, class_label)."""
    return usable_rows(corpus).groupBy("tweet_id").agg(F.min("class_label").alias("class_label"))


def split_documents(corpus: DataFrame, split: str) -> DataFrame:
    """Usable documents of one split: (tweet_id, tweet_text, class_label) of the row with the smallest text, then label."""
    rows = usable_rows(corpus).filter(F.col("split") == split)
    return rows.groupBy("tweet_id").agg(F.min(F.struct("tweet_text", "class_label")).alias("d")).select("tweet_id", "d.*")


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """Distinct usable rows with trimmed text (the clean typed corpus)."""
    return (
        usable_rows(corpus)
        .select("tweet_id", trimmed("tweet_text").alias("tweet_text"), "class_label", "disaster_type", "split")
        .distinct()
    )


def quarantined_rows(corpus: DataFrame) -> DataFrame:
    """Rows that are not usable, with the reason."""
    reason = (
        F.when(F.col("tweet_text").isNull(), "null text")
        .when(F.length(trimmed("tweet_text")) == 0, "blank text")
        .otherwise("null label")
    )
    return corpus.filter(~usable_condition()).withColumn("reason", reason)
