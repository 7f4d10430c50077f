"""Co-mention graph jobs: edges among the 20 most mentioned places, nodes, top pairs, examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textpulse.operators import graph
from textpulse.operators import timeline as tl
from textpulse.plans.common_sql import ENRICHED_POSTS_CTE, with_ctes
from textpulse.plans.timeline_jobs import stored_enriched

TOP_PLACES = 20


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched posts, stored once: every job here reads them for the top-place list and again."""
    return stored_enriched(spark, data_dir)


def _edges(posts: DataFrame) -> DataFrame:
    return graph.location_pairs(posts, tl.top_location_names(posts, TOP_PLACES))


def location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two of the top places are mentioned in the same post, per class."""
    return _edges(_posts(spark, data_dir))


def location_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node weights and degrees of the co-mention graph per class."""
    return graph.location_nodes(_edges(_posts(spark, data_dir)))


def top_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest co-mention pair of each class."""
    return graph.top_location_pairs(_edges(_posts(spark, data_dir)), 1)


def posts_for_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five example posts per class mentioning both places of its heaviest pair."""
    posts = _posts(spark, data_dir)
    top = graph.top_location_pairs(_edges(posts), 1)
    return graph.posts_for_pair(posts, top, 5)


# Reference SQL (DuckDB): pairs by position over the listed places.
LOCATION_PAIRS_SQL = with_ctes(ENRICHED_POSTS_CTE, """,
top AS (SELECT location FROM (SELECT unnest(locations) AS location, count(*) AS n FROM ep GROUP BY 1)
        ORDER BY n DESC, location LIMIT 20),
m AS (SELECT post_id, class_label, generate_subscripts(locations, 1) AS pos, unnest(locations) AS location FROM ep),
lm AS (SELECT * FROM m WHERE location IN (SELECT location FROM top))
SELECT a.class_label, a.location AS location_x, b.location AS location_y, count(*) AS n_pairs
FROM lm a JOIN lm b ON a.post_id = b.post_id AND a.pos <> b.pos AND a.location > b.location
GROUP BY ALL""")

LOCATION_NODES_SQL = "WITH e AS (" + LOCATION_PAIRS_SQL + """)
SELECT class_label, location, sum(n_pairs) AS weight, count(*) AS degree FROM (
  SELECT class_label, location_x AS location, n_pairs FROM e
  UNION ALL SELECT class_label, location_y AS location, n_pairs FROM e) GROUP BY ALL"""

TOP_LOCATION_PAIRS_SQL = "WITH e AS (" + LOCATION_PAIRS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY class_label ORDER BY n_pairs DESC, location_x, location_y) AS rank
      FROM e)
SELECT class_label, location_x, location_y, n_pairs, rank::INT AS rank FROM r WHERE rank <= 1"""

POSTS_FOR_PAIR_SQL = "WITH tp AS (" + TOP_LOCATION_PAIRS_SQL + """),
""" + ENRICHED_POSTS_CTE.strip() + """,
hit AS (SELECT tp.class_label, tp.location_x, tp.location_y, ep.post_id, ep.text, ep.locations,
               row_number() OVER (PARTITION BY tp.class_label, tp.location_x, tp.location_y
                                  ORDER BY md5(ep.post_id::VARCHAR)) AS rn
        FROM tp JOIN ep ON ep.class_label = tp.class_label
        WHERE list_contains(ep.locations, tp.location_x) AND list_contains(ep.locations, tp.location_y))
SELECT class_label, location_x, location_y, post_id, text, locations FROM hit WHERE rn <= 5"""
