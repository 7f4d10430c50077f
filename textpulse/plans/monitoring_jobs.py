"""The whole monitoring job over fetched posts: classify, locate, count, and write the timeline tables.

The scored and located posts are written once and read back, which cuts the lineage: every
later table (intensity, places per bucket, samples, co-mention graph, place timeline) is an
independent aggregation over that stored table, and a lost executor only recomputes from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import graph
from textpulse.operators import models as md
from textpulse.operators import timeline as tl
from textpulse.operators.enrich import with_author, with_locations
from textpulse.plans import model_jobs
from textpulse.sources.posts import canonical_posts
from textpulse.sources.tables import new_output_dir, read_table, write_parquet

TOP_PLACES = 20
TIMELINE_PLACES = 10


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical posts with text and time, with the classifier's label, places and author name."""
    model = model_jobs.text_classifier(spark, data_dir, "logistic_regression")
    canon = canonical_posts(read_table(spark, data_dir, "raw_posts"),
                            ["author_id", "created_at", "text", "geo_tags", "search_kind"])
    # Every post has an id. Said here, the lookup of places reads the posts that are already shuffled instead of shuffling them again.
    canon = canon.filter(F.col("post_id").isNotNull() & F.col("text").isNotNull() & F.col("created_at").isNotNull())
    keep = ["post_id", "author_id", "created_at", "text", "geo_tags", "search_kind"]
    scored = md.predictions(model, md.with_classifier_terms(canon, "text", keep), keep)
    posts = scored.select(*[c for c in keep if c != "search_kind"], F.col("search_kind").alias("disaster_kind"),
                          F.col("predicted_label").alias("class_label"), F.col("probability").alias("confidence"))
    posts = with_locations(posts, read_table(spark, data_dir, "places"))
    return with_author(posts, read_table(spark, data_dir, "authors"))


def recent_post_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Intensity per 8-hour bucket, predicted class and kind; the timeline tables are written beside it."""
    out_dir = out_dir or new_output_dir(spark, "recent_post_analysis")
    posts = write_parquet(scored_posts(spark, data_dir), os.path.join(out_dir, "enriched_posts"))
    counts = write_parquet(tl.bucket_counts(posts).select("bucket", "class_label", "disaster_kind", "n_posts"),
                           os.path.join(out_dir, "bucket_counts"))
    listed = tl.top_location_names(posts, TOP_PLACES)
    tops = tl.top_locations_per_bucket(posts, listed, 3, 2)
    samples = tl.sample_texts_per_bucket(posts, 5, 2)
    write_parquet(samples.join(tops, ["bucket", "class_label"]).select(
        "bucket", "class_label", "texts", "locations", "n_mentions"), os.path.join(out_dir, "top_places_per_bucket"))
    edges = write_parquet(graph.location_pairs(posts, listed), os.path.join(out_dir, "co_mention_edges"))
    write_parquet(graph.location_nodes(edges), os.path.join(out_dir, "co_mention_nodes"))
    write_parquet(tl.location_timeline(posts, listed[:TIMELINE_PLACES], 8), os.path.join(out_dir, "location_timeline"))
    return counts
