"""Author profile snapshots: the current profile of each author.

The latest ``seen_at`` snapshot wins; its columns are taken as they are (a null name is not filled
from older snapshots). ``max_by`` is order-independent, so snapshots may arrive in any order or
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("name", "username", "followers", "verified", "seen_at")


def current_profiles(authors: DataFrame, with_count: bool = False,
                     columns: tuple[str, ...] = PROFILE_COLUMNS) -> DataFrame:
    """One row per author_id from the latest snapshot (plus the number of snapshots)."""
    cols = tuple(columns) if "seen_at" in columns else (*columns, "seen_at")
    aggs = [F.max_by(F.struct(*cols), F.col("seen_at")).alias("cur")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_snapshots"))
    out = authors.groupBy("author_id").agg(*aggs)
    return out.select("author_id", *[F.col("cur")[c].alias(c) for c in columns],
                      *(["n_snapshots"] if with_count else []))
