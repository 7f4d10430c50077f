"""The enriched post table: canonical posts with current label, author and cleaned places.

Plan shape: the canonical pick and the current label are both aggregations on ``post_id``, so
their join needs no further exchange. Place cleaning explodes ``geo_tags`` with positions, looks
each trimmed tag up in the (size-checked, broadcast) gazetteer by lower-cased name and collects the
matches back per ``post_id`` — still on the same partitioning, so again without a shuffle. Only
the author lookup repartitions by ``author_id``; a relay account writing a large share of posts is
a hot key there, which adaptive execution splits (skew join) or avoids (broadcast of a small
profile table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.sources.labels import current_labels
from textpulse.sources.posts import canonical_posts
from textpulse.sources.profiles import current_profiles

def empty_strings():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def strip_ws(col):
    """Leading and trailing white space removed (Unicode aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def gazetteer_keys(places: DataFrame) -> DataFrame:
    """(key = lower-cased name, name) with one spelling per key."""
    return places.groupBy(F.lower("name").alias("key")).agg(F.min("name").alias("name"))


def labelled_posts(raw: DataFrame, labels: DataFrame, columns: tuple[str, ...] = ("author_id", "created_at", "text"),
                   keep_null_time: bool = False, current: bool = False) -> DataFrame:
    """Canonical posts that carry a current label; disaster_kind = search_kind of the canonical row.

    Posts with a null created_at are dropped unless ``keep_null_time``. ``current`` tells that ``labels``
    already has one row per post.
    """
    cols = list(dict.fromkeys([*columns, "created_at", "search_kind"]))
    canon = canonical_posts(raw, cols)
    cur = (labels if current else current_labels(labels)).select("post_id", "class_label")
    posts = canon.join(cur, "post_id")
    if not keep_null_time:
        posts = posts.filter(F.col("created_at").isNotNull())
    return posts.withColumnRenamed("search_kind", "disaster_kind")


def with_locations(posts: DataFrame, places: DataFrame, tags_col: str = "geo_tags") -> DataFrame:
    """Replace the raw tag array by ``locations``: gazetteer spellings of the matching tags.

    Tags are trimmed and matched case-insensitively; unmatched tags are dropped, repeats and
    order kept; an empty array when there are no tags.
    """
    tags = posts.select("post_id", F.posexplode(tags_col).alias("pos", "tag"))
    matched = tags.join(gazetteer_keys(places), F.lower(strip_ws(F.col("tag"))) == F.col("key"))
    per_post = matched.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_locs"))
    out = posts.join(per_post, "post_id", "left").drop(tags_col)
    return out.withColumn(
        "locations", F.coalesce(F.transform("_locs", lambda s: s["name"]), empty_strings())
    ).drop("_locs")


def with_author(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Add name and username of the author's latest snapshot (null when the author is unknown)."""
    prof = current_profiles(authors, columns=("name", "username"))
    return posts.join(prof, "author_id", "left")


def enriched_posts(raw: DataFrame, labels: DataFrame, places: DataFrame,
                   authors: DataFrame | None = None, keep_null_time: bool = False, current: bool = False) -> DataFrame:
    """Canonical labelled posts with locations (and author name/username when authors are given)."""
    posts = labelled_posts(raw, labels, ("author_id", "created_at", "text", "geo_tags"), keep_null_time, current)
    posts = with_locations(posts, places)
    if authors is not None:
        posts = with_author(posts, authors)
    cols = ["post_id", "author_id", "created_at", "text", "disaster_kind", "class_label"]
    if authors is not None:
        cols += ["name", "username"]
    return posts.select(*cols, "locations")
