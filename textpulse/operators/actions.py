"""Action recommendations: deduplicated posts, verb and link extraction, recommendation sentences.

Deduplication groups by the exact text with a single ``min_by`` aggregate (partial aggregation
before the shuffle), so a text repeated a million times by a relay account costs one partial row
per task, not a million rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.functions.keys import utc_date
from textpulse.operators.topk import top_k

# Class of posts that carry calls to act (rescue, volunteering or donation).
ACTION_CLASS = "rescue_volunteering_or_donation_effort"


def dedupe_with_count(posts: DataFrame) -> DataFrame:
    """One row per distinct text with its number of posts; the kept post is the earliest created
    (nulls last, ties by smallest post_id). Columns: text, tweet_count, post_id, author_id, created_at."""
    key = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("post_id"))
    return (
        posts.filter(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("tweet_count"),
             F.min_by(F.struct("post_id", "author_id", "created_at"), key).alias("p"))
        .select("text", "tweet_count", "p.post_id", "p.author_id", "p.created_at")
    )


def filter_by_verb(deduped: DataFrame, verbs: list[str], since: str, n: int = 20) -> DataFrame:
    """Deduplicated posts since a UTC date whose lower-cased verbs meet the requested verbs.

    The value 'all' among the requested verbs disables the verb filter. Ordered by tweet_count
    desc, then post_id; the first n are kept with their rank.
    """
    found = F.array_sort(F.array_distinct(F.transform(tx.action_verbs("text"), F.lower)))
    rows = deduped.withColumn("verbs", found).filter(utc_date("created_at") >= F.lit(since).cast("date"))
    wanted = [v.lower() for v in verbs]
    if "all" not in wanted:
        rows = rows.filter(F.arrays_overlap("verbs", F.array(*[F.lit(v) for v in wanted])))
    out = top_k(rows, [F.col("tweet_count").desc(), F.col("post_id")], n)
    return out.select("post_id", "text", "tweet_count", "verbs", F.col("rank").cast("int").alias("rank"))


def search_posts(deduped: DataFrame, enriched: DataFrame, classes: list[str], since: str,
                 places: list[str], n: int = 5) -> DataFrame:
    """The search page: deduplicated posts whose kept post is of the chosen classes, created on or
    after a UTC date, and mentioning one of the chosen places; most repeated first."""
    info = enriched.select("post_id", "class_label", "name", "locations")
    rows = deduped.join(info, "post_id").filter(
        F.col("class_label").isin(classes)
        & (utc_date("created_at") >= F.lit(since).cast("date"))
        & F.arrays_overlap("locations", F.array(*[F.lit(p) for p in places]))
    )
    out = top_k(rows, [F.col("tweet_count").desc(), F.col("post_id")], n)
    return out.select("created_at", "text", "name", F.col("class_label").alias("predicted_class"),
                      "tweet_count", F.col("rank").cast("int").alias("rank"))


def recommendations(deduped: DataFrame, labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Recommendation sentences of deduplicated action posts with at least one verb and one URL.

    ``labels`` holds the current label per post_id, ``profiles`` the latest name/username per
    author. One row per (post_id, url_pos).
    """
    acts = (
        deduped.join(labels.select("post_id", "class_label"), "post_id")
        .filter(F.col("class_label") == ACTION_CLASS)
        .select("post_id", "author_id", "tweet_count", tx.action_verbs("text").alias("verbs"),
                tx.urls("text").alias("urls"), tx.retweet_author("text").alias("rt_author"))
        .filter((F.size("verbs") > 0) & (F.size("urls") > 0))
    )
    named = acts.join(profiles.select("author_id", "name", "username"), "author_id", "left")
    author = F.coalesce("rt_author", "name", "username")
    rows = named.select("post_id", author.alias("author"), tx.verb_text("verbs").alias("verb_text"),
                        "tweet_count", F.posexplode("urls").alias("url_pos", "url"))
    first = F.concat(F.col("author"), F.lit(" and "), (F.col("tweet_count") - 1).cast("string"),
                     F.lit(" others recommend you "), F.col("verb_text"), F.lit(".  More information at "),
                     F.col("url"))
    other = F.concat(F.lit("Please also consider donating to "), F.col("url"))
    return rows.select("post_id", F.col("url_pos").cast("int").alias("url_pos"), "author", "verb_text", "url",
                       "tweet_count", F.when(F.col("url_pos") == 0, first).otherwise(other).alias("message"))
