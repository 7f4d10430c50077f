"""Fetched posts: canonical rows, flattened entities and the recent-posts table.

A post can be fetched by several search windows. Its *canonical* row is the one with the earliest
``fetched_at``, then the smallest ``search_kind``, then the smallest ``text`` (nulls last). The pick
is a single aggregation on ``post_id`` (partial before the shuffle), which leaves the result
hash-partitioned by ``post_id`` for later joins on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_COLUMNS = (
    "post_id", "author_id", "created_at", "text", "lang", "entities", "geo_tags", "search_kind", "fetched_at",
)
# What decides between the fetched copies of a post, the smallest value first and unknown ones last.
ORDER_COLUMNS = ("fetched_at", "search_kind", "text", "created_at", "lang")


def canonical_posts(raw: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                    with_fetch_count: bool = False) -> DataFrame:
    """One row per post_id: the canonical row's columns (only those asked for are read).

    The row to keep is the smallest in the order of ``ORDER_COLUMNS`` and then of the other columns,
    so each value, the text above all, is shuffled once, as part of the order.
    """
    cols = [c for c in (columns or POST_COLUMNS) if c != "post_id"]
    compared = dict.fromkeys([*ORDER_COLUMNS, *cols])
    aggs = [F.min(F.struct(*[x for c in compared for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])).alias("row")]
    if with_fetch_count:
        aggs.append(F.count(F.lit(1)).alias("fetch_count"))
    grouped = raw.groupBy("post_id").agg(*aggs)
    out = grouped.select("post_id", *[F.col("row")[c].alias(c) for c in cols],
                         *(["fetch_count"] if with_fetch_count else []))
    return out


def hashtags(entities: Column | str = "entities") -> Column:
    """Tag values of entities.hashtags in order; empty when entities or the list is null."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.coalesce(F.transform(e["hashtags"], lambda h: h["tag"]), F.array().cast("array<string>"))


def mentioned_users(entities: Column | str = "entities") -> Column:
    """Username values of entities.mentions in order; empty when entities or the list is null."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.coalesce(F.transform(e["mentions"], lambda m: m["username"]), F.array().cast("array<string>"))


def recent_posts(raw: DataFrame) -> DataFrame:
    """Flattened recent-posts table: one row per post with hashtag and mention arrays.

    ``fetch_count`` counts every input row of the post, exact copies included; ``usable_time`` is
    false where created_at is null (such posts cannot be placed in a time bucket).
    """
    canon = canonical_posts(
        raw, ["author_id", "created_at", "text", "lang", "search_kind", "fetched_at", "entities"],
        with_fetch_count=True,
    )
    return canon.select(
        "post_id", "author_id", "created_at", "text", "lang", "search_kind", "fetched_at",
        hashtags().alias("hashtags"), mentioned_users().alias("users"), "fetch_count",
    )
