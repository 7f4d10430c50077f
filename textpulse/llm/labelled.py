"""Training rows of the text classifiers: a bounded sample of the labelled documents."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, folds: int) -> Column:
    """crc32 of the id as text, modulo the number of folds; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def fold_of(doc_id: int, folds: int) -> int:
    """The same for one Python number."""
    return zlib.crc32(str(int(doc_id)).encode()) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """About ``rows`` labelled documents as (doc_id, text, label), with distinct texts.

    ``usable`` filters the labels by doc_id. Missing labels, ids with both labels and documents
    without text are left out. The choice follows a hash of the id, so reruns agree.
    """
    known = (labels.where(usable & F.col("doc_id").isNotNull()).where(F.col(label).isin(0, 1))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about ``rows`` small rows, so they may go to every task.
    return (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .withColumn("h", F.xxhash64("text")).dropDuplicates(["h"]).drop("h"))
