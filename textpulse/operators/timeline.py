"""Intensity over time: bucket counts, their summaries, and place mentions per bucket.

All counts are hash aggregations with partial (map-side) aggregation, so a hot bucket, class or
place never ships its raw rows to one task — only one partial count per task and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions.keys import floor_hours
from textpulse.operators.topk import top_k, top_k_per_group

# Class sets of the comparative analysis: classes of people directly affected now ("active")
# and classes about help and reactions ("past").
ACTIVE_CLASSES = ("displaced_people_and_evacuations", "injured_or_dead_people")
PAST_CLASSES = ("rescue_volunteering_or_donation_effort", "requests_or_urgent_needs", "sympathy_and_support")
CLASS_SETS = {"active": ACTIVE_CLASSES, "past": PAST_CLASSES}

# Display titles of the disaster kinds (singular, plural).
KIND_TITLES = {
    "earthquake": ("Earthquake", "Earthquakes"),
    "fire": ("Wildfire", "Wildfires"),
    "flood": ("Flood", "Floods"),
    "hurricane": ("Hurricane", "Hurricanes"),
}


def bucket_counts(posts: DataFrame, hours: int = 8, keys: Sequence[str] = ("class_label", "disaster_kind"),
                  count_col: str = "n_posts") -> DataFrame:
    """Posts per time bucket and keys; only non-empty cells."""
    return (
        posts.filter(F.col("created_at").isNotNull())
        .groupBy(floor_hours("created_at", hours).alias("bucket"), *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def class_set_of(col: str = "class_label"):
    """Name of the class set a class belongs to (null for classes in no set)."""
    expr = F.lit(None).cast("string")
    for name, classes in reversed(list(CLASS_SETS.items())):
        expr = F.when(F.col(col).isin(list(classes)), F.lit(name)).otherwise(expr)
    return expr


def bucket_count_summary(cells: DataFrame) -> DataFrame:
    """Min, max, mean and sample std of cell counts per (class set, disaster kind)."""
    return (
        cells.withColumn("class_set", class_set_of())
        .filter(F.col("class_set").isNotNull())
        .groupBy("class_set", "disaster_kind")
        .agg(
            F.count(F.lit(1)).alias("n_cells"),
            F.min("n_posts").alias("min_count"),
            F.max("n_posts").alias("max_count"),
            F.avg("n_posts").alias("mean_count"),
            F.stddev_samp("n_posts").alias("std_count"),
        )
    )


def box_plot_stats(cells: DataFrame, by: str = "disaster_kind", value: str = "n_posts") -> DataFrame:
    """Quartiles (linear interpolation), 1.5·IQR whiskers and outlier count per group."""
    q = cells.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.percentile(F.col(value).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).select(by, "n_cells", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = F.col(value)
    joined = cells.select(by, value).join(F.broadcast(q), by)
    return joined.groupBy(by, "n_cells", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("lo"), v)).cast("long").alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).cast("long").alias("upper_whisker"),
        F.count(F.when((v < F.col("lo")) | (v > F.col("hi")), 1)).alias("n_outliers"),
    )


def mean_timeline(cells: DataFrame) -> DataFrame:
    """Mean cell count across the classes present per (bucket, disaster kind)."""
    return cells.groupBy("bucket", "disaster_kind").agg(
        F.avg("n_posts").alias("mean_count"), F.count(F.lit(1)).alias("n_classes"))


def mentions(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``locations`` (repeats in a post count each)."""
    return posts.select(*keep, F.explode("locations").alias("location"))


def top_locations(posts: DataFrame, n: int = 20) -> DataFrame:
    """The n most mentioned places, ties by name: (location, n_mentions, rank)."""
    counts = mentions(posts).groupBy("location").agg(F.count(F.lit(1)).alias("n_mentions"))
    return top_k(counts, [F.col("n_mentions").desc(), F.col("location").asc()], n).withColumn(
        "rank", F.col("rank").cast("int"))


def top_location_names(posts: DataFrame, n: int) -> list[str]:
    """Names of the n most mentioned places (a bounded list: at most n strings reach the driver)."""
    return [r["location"] for r in top_locations(posts, n).select("location").collect()]


def top_locations_per_kind(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per disaster kind, the n most mentioned places of that kind's posts."""
    counts = mentions(posts, ["disaster_kind"]).groupBy("disaster_kind", "location").agg(
        F.count(F.lit(1)).alias("n_mentions"))
    w = Window.partitionBy("disaster_kind").orderBy(F.col("n_mentions").desc(), F.col("location"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "disaster_kind", "location", "n_mentions", F.col("rank").cast("int").alias("rank"))


def location_timeline(posts: DataFrame, listed: list[str], hours: int = 8) -> DataFrame:
    """Mentions of the listed places per time bucket."""
    m = mentions(posts.filter(F.col("created_at").isNotNull()), ["created_at"]).filter(F.col("location").isin(listed))
    return m.groupBy(floor_hours("created_at", hours).alias("bucket"), "location").agg(
        F.count(F.lit(1)).alias("n_mentions"))


def category_per_location(posts: DataFrame, listed: list[str], hours: int = 1) -> DataFrame:
    """Mentions of the listed places per (bucket, class, place) with a 'place: class' key."""
    m = mentions(posts.filter(F.col("created_at").isNotNull()), ["created_at", "class_label"]).filter(
        F.col("location").isin(listed))
    return m.groupBy(floor_hours("created_at", hours).alias("bucket"), "class_label", "location").agg(
        F.count(F.lit(1)).alias("n_mentions")
    ).withColumn("key", F.concat(F.col("location"), F.lit(": "), F.col("class_label")))


def top_locations_per_bucket(posts: DataFrame, listed: list[str], n: int = 3, hours: int = 2) -> DataFrame:
    """Per (bucket, class): the n most mentioned listed places (sorted) and all listed mentions."""
    m = mentions(posts.filter(F.col("created_at").isNotNull()), ["created_at", "class_label"]).filter(
        F.col("location").isin(listed))
    counts = m.groupBy(floor_hours("created_at", hours).alias("bucket"), "class_label", "location").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("bucket", "class_label").orderBy(F.col("n").desc(), F.col("location"))
    ranked = counts.withColumn("rn", F.row_number().over(w))
    return ranked.groupBy("bucket", "class_label").agg(
        F.array_sort(F.collect_list(F.when(F.col("rn") <= n, F.col("location")))).alias("locations"),
        F.sum("n").alias("n_mentions"),
    )


def sample_texts_per_bucket(posts: DataFrame, n: int = 5, hours: int = 2) -> DataFrame:
    """Per (bucket, class): up to n distinct texts with the smallest md5, ordered by it.

    Texts are made distinct by a shuffle on (bucket, class, text), and the smallest hashes are
    picked in two salted steps, so a hot bucket never sorts all its texts in one task.
    """
    texts = (
        posts.filter(F.col("text").isNotNull() & F.col("created_at").isNotNull())
        .select(floor_hours("created_at", hours).alias("bucket"), "class_label", "text")
        .distinct()
        .withColumn("h", F.md5("text"))
    )
    picked = top_k_per_group(texts, ["bucket", "class_label"], [F.col("h")], n, salt_by=["h"])
    return picked.groupBy("bucket", "class_label").agg(
        F.array_sort(F.collect_list(F.struct("h", "text"))).alias("s")
    ).select("bucket", "class_label", F.transform("s", lambda x: x["text"]).alias("texts"))


def first_posts_in_range(posts: DataFrame, start, end, n: int = 19) -> DataFrame:
    """Per class, the first n posts with start <= created_at <= end, by (created_at, post_id)."""
    in_range = posts.filter((F.col("created_at") >= start) & (F.col("created_at") <= end)).select(
        "class_label", "post_id", "created_at", "text")
    out = top_k_per_group(in_range, ["class_label"], [F.col("created_at"), F.col("post_id")], n,
                          rank_col="position", salt_by=["post_id"])
    return out.withColumn("position", F.col("position").cast("int"))


def distinct_place_values(posts: DataFrame) -> DataFrame:
    """Every place value in any post's locations with the number of posts holding it, plus 'all'."""
    per_value = (
        posts.select("post_id", F.explode(F.array_distinct("locations")).alias("location"))
        .groupBy("location").agg(F.count(F.lit(1)).alias("n_posts"))
    )
    total = posts.agg(F.count(F.lit(1)).alias("n_posts")).select(F.lit("all").alias("location"), "n_posts")
    return per_value.unionByName(total)


def kind_titles(kinds: DataFrame, col: str = "search_kind") -> DataFrame:
    """Add display titles of disaster kinds; unknown codes get 'Undefined'."""
    title = F.lit("Undefined")
    plural = F.lit("Undefined")
    for code, (one, many) in KIND_TITLES.items():
        title = F.when(F.col(col) == code, F.lit(one)).otherwise(title)
        plural = F.when(F.col(col) == code, F.lit(many)).otherwise(plural)
    return kinds.withColumn("title", title).withColumn("plural_title", plural)
