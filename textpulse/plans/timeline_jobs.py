"""Timeline jobs over the enriched posts: intensity, places per bucket, the search page.

Each job takes the Spark session and the folder holding the tables and returns its result as a
DataFrame. Places lists that parameterise later steps (top 5, 10 or 20 places) are computed first
and reach the driver as at most n names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.functions.keys import utc_timestamp
from textpulse.operators import timeline as tl
from textpulse.operators.enrich import enriched_posts, labelled_posts
from textpulse.plans.common_sql import CANONICAL_POSTS_CTE, ENRICHED_POSTS_CTE, LABELLED_POSTS_CTE, with_ctes
from textpulse.sources.posts import canonical_posts
from textpulse.sources.tables import new_output_dir, read_table, write_parquet


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_posts(read_table(spark, data_dir, "raw_posts"), read_table(spark, data_dir, "post_labels"))


def _enriched(spark: SparkSession, data_dir: str, with_authors: bool = False) -> DataFrame:
    return enriched_posts(
        read_table(spark, data_dir, "raw_posts"), read_table(spark, data_dir, "post_labels"),
        read_table(spark, data_dir, "places"),
        read_table(spark, data_dir, "authors") if with_authors else None,
    )


def stored_enriched(spark: SparkSession, data_dir: str, with_authors: bool = False) -> DataFrame:
    """Enriched posts written once to the shared work folder, for jobs that read them twice (first for a
    top-place list, then for the aggregation): built in one pass, and a lost executor reads the
    stored copy instead of re-running the canonical-row and label shuffles."""
    path = os.path.join(new_output_dir(spark, "enriched_posts"), "posts")
    return write_parquet(_enriched(spark, data_dir, with_authors), path)


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts per 8-hour bucket, class and disaster kind."""
    return tl.bucket_counts(_labelled(spark, data_dir)).select("bucket", "class_label", "disaster_kind", "n_posts")


def bucket_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of 8-hour cell counts per disaster kind for the active and past class sets."""
    return tl.bucket_count_summary(tl.bucket_counts(_labelled(spark, data_dir)))


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of 8-hour cell counts per disaster kind."""
    return tl.box_plot_stats(tl.bucket_counts(_labelled(spark, data_dir)))


def mean_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean count across classes per 8-hour bucket and disaster kind."""
    return tl.mean_timeline(tl.bucket_counts(_labelled(spark, data_dir)))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most mentioned places over all enriched posts."""
    return tl.top_locations(_enriched(spark, data_dir), 20)


def top_locations_per_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most mentioned places within each disaster kind."""
    return tl.top_locations_per_kind(_enriched(spark, data_dir), 10)


def location_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of the 10 most mentioned places per 8-hour bucket."""
    posts = stored_enriched(spark, data_dir)
    return tl.location_timeline(posts, tl.top_location_names(posts, 10), 8)


def category_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mentions per class of the 5 most mentioned places."""
    posts = stored_enriched(spark, data_dir)
    return tl.category_per_location(posts, tl.top_location_names(posts, 5), 1)


def top_locations_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-hour bucket and class: the 3 most mentioned of the top 20 places, and all their mentions."""
    posts = stored_enriched(spark, data_dir)
    return tl.top_locations_per_bucket(posts, tl.top_location_names(posts, 20), 3, 2)


def sample_texts_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 5 distinct texts per 2-hour bucket and class, joined to that group's top places."""
    posts = stored_enriched(spark, data_dir)
    tops = tl.top_locations_per_bucket(posts, tl.top_location_names(posts, 20), 3, 2)
    samples = tl.sample_texts_per_bucket(posts, 5, 2)
    return samples.join(tops, ["bucket", "class_label"]).select(
        "bucket", "class_label", "texts", "locations", "n_mentions")


def first_posts_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 19 posts per class between 2026-03-04 and 2026-03-05 (inclusive), for a brushed view."""
    return tl.first_posts_in_range(
        _labelled(spark, data_dir), utc_timestamp("2026-03-04 00:00"), utc_timestamp("2026-03-05 00:00"), 19)


def distinct_place_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All place values of enriched posts, with post counts, plus 'all'."""
    return tl.distinct_place_values(_enriched(spark, data_dir))


def kind_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display titles per search kind with the number of canonical posts of that kind."""
    canon = canonical_posts(read_table(spark, data_dir, "raw_posts"), ["search_kind"])
    counts = canon.groupBy("search_kind").agg(F.count(F.lit(1)).alias("n_posts"))
    return tl.kind_titles(counts).select("search_kind", "title", "plural_title", "n_posts")


# Reference SQL (DuckDB) of the jobs above, used by the tests.
BUCKET_COUNTS_SQL = with_ctes(LABELLED_POSTS_CTE, """
SELECT time_bucket(INTERVAL '8 hours', created_at, TIMESTAMP '1970-01-01') AS bucket,
       class_label, disaster_kind, count(*) AS n_posts
FROM lp GROUP BY ALL""")

TOP_LOCATIONS_SQL = with_ctes(ENRICHED_POSTS_CTE, """
SELECT location, n_mentions, row_number() OVER (ORDER BY n_mentions DESC, location) AS rank
FROM (SELECT unnest(locations) AS location, count(*) AS n_mentions FROM ep GROUP BY 1)
ORDER BY n_mentions DESC, location LIMIT 20""")

TOP_LOCATIONS_PER_BUCKET_SQL = with_ctes(ENRICHED_POSTS_CTE, """,
top AS (SELECT location FROM (SELECT unnest(locations) AS location, count(*) AS n FROM ep GROUP BY 1)
        ORDER BY n DESC, location LIMIT 20),
m AS (SELECT time_bucket(INTERVAL '2 hours', created_at, TIMESTAMP '1970-01-01') AS bucket, class_label,
             unnest(locations) AS location FROM ep),
c AS (SELECT bucket, class_label, location, count(*) AS n FROM m WHERE location IN (SELECT location FROM top)
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, class_label ORDER BY n DESC, location) AS rn FROM c)
SELECT bucket, class_label, list_sort(list(location) FILTER (WHERE rn <= 3)) AS locations, sum(n) AS n_mentions
FROM r GROUP BY ALL""")

BOX_PLOT_STATS_SQL = with_ctes(LABELLED_POSTS_CTE, """,
cells AS (SELECT time_bucket(INTERVAL '8 hours', created_at, TIMESTAMP '1970-01-01') AS bucket,
                 class_label, disaster_kind, count(*) AS n_posts FROM lp GROUP BY ALL),
q AS (SELECT disaster_kind, count(*) AS n_cells, quantile_cont(n_posts, 0.25) AS q1,
             quantile_cont(n_posts, 0.5) AS median, quantile_cont(n_posts, 0.75) AS q3
      FROM cells GROUP BY 1)
SELECT q.disaster_kind, n_cells, q1, median, q3,
       min(n_posts) FILTER (WHERE n_posts >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(n_posts) FILTER (WHERE n_posts <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE n_posts < q1 - 1.5 * (q3 - q1) OR n_posts > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM cells JOIN q USING (disaster_kind) GROUP BY ALL""")

_CELLS = """,
cells AS (
  SELECT time_bucket(INTERVAL '8 hours', created_at, TIMESTAMP '1970-01-01') AS bucket, class_label, disaster_kind,
         count(*) AS n_posts
  FROM lp GROUP BY ALL)"""

MEAN_TIMELINE_SQL = with_ctes(LABELLED_POSTS_CTE + _CELLS, """
SELECT bucket, disaster_kind, avg(n_posts) AS mean_count, count(*) AS n_classes FROM cells GROUP BY ALL""")

BUCKET_COUNT_SUMMARY_SQL = with_ctes(LABELLED_POSTS_CTE + _CELLS, """
SELECT CASE WHEN class_label IN ('displaced_people_and_evacuations', 'injured_or_dead_people') THEN 'active'
            ELSE 'past' END AS class_set,
       disaster_kind, count(*) AS n_cells, min(n_posts) AS min_count, max(n_posts) AS max_count,
       avg(n_posts) AS mean_count, stddev_samp(n_posts) AS std_count
FROM cells
WHERE class_label IN ('displaced_people_and_evacuations', 'injured_or_dead_people',
                      'rescue_volunteering_or_donation_effort', 'requests_or_urgent_needs', 'sympathy_and_support')
GROUP BY ALL""")

TOP_LOCATIONS_PER_KIND_SQL = with_ctes(ENRICHED_POSTS_CTE, """,
m AS (SELECT disaster_kind, unnest(locations) AS location FROM ep),
c AS (SELECT disaster_kind, location, count(*) AS n_mentions FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY disaster_kind ORDER BY n_mentions DESC, location) AS rank FROM c)
SELECT disaster_kind, location, n_mentions, rank::INT AS rank FROM r WHERE rank <= 10""")

LOCATION_TIMELINE_SQL = with_ctes(ENRICHED_POSTS_CTE, """,
m AS (SELECT created_at, unnest(locations) AS location FROM ep),
top AS (SELECT location FROM (SELECT location, count(*) AS n FROM m GROUP BY 1) ORDER BY n DESC, location LIMIT 10)
SELECT time_bucket(INTERVAL '8 hours', created_at, TIMESTAMP '1970-01-01') AS bucket, location, count(*) AS n_mentions
FROM m WHERE location IN (SELECT location FROM top) GROUP BY ALL""")

KIND_TITLES_SQL = with_ctes(CANONICAL_POSTS_CTE, """
SELECT search_kind,
       CASE search_kind WHEN 'earthquake' THEN 'Earthquake' WHEN 'fire' THEN 'Wildfire' WHEN 'flood' THEN 'Flood'
                        WHEN 'hurricane' THEN 'Hurricane' ELSE 'Undefined' END AS title,
       CASE search_kind WHEN 'earthquake' THEN 'Earthquakes' WHEN 'fire' THEN 'Wildfires' WHEN 'flood' THEN 'Floods'
                        WHEN 'hurricane' THEN 'Hurricanes' ELSE 'Undefined' END AS plural_title,
       count(*) AS n_posts
FROM canon GROUP BY ALL""")

CATEGORY_PER_LOCATION_SQL = with_ctes(ENRICHED_POSTS_CTE, """,
m AS (SELECT created_at, class_label, unnest(locations) AS location FROM ep),
top AS (SELECT location FROM (SELECT location, count(*) AS n FROM m GROUP BY 1) ORDER BY n DESC, location LIMIT 5)
SELECT time_bucket(INTERVAL '1 hour', created_at, TIMESTAMP '1970-01-01') AS bucket, class_label, location,
       count(*) AS n_mentions, location || ': ' || class_label AS key
FROM m WHERE location IN (SELECT location FROM top) GROUP BY ALL""")

DISTINCT_PLACE_VALUES_SQL = with_ctes(ENRICHED_POSTS_CTE, """
SELECT location, count(DISTINCT post_id) AS n_posts
FROM (SELECT post_id, unnest(locations) AS location FROM ep) GROUP BY 1
UNION ALL SELECT 'all', count(*) FROM ep""")

FIRST_POSTS_IN_RANGE_SQL = with_ctes(LABELLED_POSTS_CTE, """,
r AS (SELECT class_label, post_id, created_at, text,
             row_number() OVER (PARTITION BY class_label ORDER BY created_at, post_id) AS position
      FROM lp WHERE created_at BETWEEN TIMESTAMP '2026-03-04 00:00:00' AND TIMESTAMP '2026-03-05 00:00:00')
SELECT class_label, post_id, created_at, text, position::INT AS position FROM r WHERE position <= 19""")

SAMPLE_TEXTS_PER_BUCKET_SQL = "WITH tops AS (" + TOP_LOCATIONS_PER_BUCKET_SQL + """),
""" + ENRICHED_POSTS_CTE.strip() + """,
d AS (SELECT DISTINCT time_bucket(INTERVAL '2 hours', created_at, TIMESTAMP '1970-01-01') AS bucket, class_label,
             text FROM ep WHERE text IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, class_label ORDER BY md5(text)) AS rn FROM d),
s AS (SELECT bucket, class_label, list(text ORDER BY md5(text)) AS texts FROM r WHERE rn <= 5 GROUP BY ALL)
SELECT s.bucket, s.class_label, s.texts, tops.locations, tops.n_mentions FROM s JOIN tops USING (bucket, class_label)"""
