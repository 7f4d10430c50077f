"""Reference SQL building blocks (DuckDB dialect) for testing the Spark jobs.

The tables are registered as views under their own names; session time zone UTC. Each job module
composes these common table expressions into the reference query of a job.
"""

# One canonical row per post: earliest fetch, smallest kind, smallest text, then known creation time and
# language (nulls last).
CANONICAL_POSTS_CTE = """
canon AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
                                 ORDER BY fetched_at, search_kind, text NULLS LAST,
                                          created_at NULLS LAST, lang NULLS LAST) AS rn
    FROM raw_posts) WHERE rn = 1)"""

# Current label per post: latest labelled_at, then smallest labeller, then smallest class.
CURRENT_LABELS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id
                                 ORDER BY labelled_at DESC, labeller, class_label) AS rn
    FROM post_labels) WHERE rn = 1)"""

# Canonical labelled posts with a timestamp.
LABELLED_POSTS_CTE = CANONICAL_POSTS_CTE + "," + CURRENT_LABELS_CTE + """,
lp AS (
  SELECT c.post_id, c.author_id, c.created_at::TIMESTAMP AS created_at, c.text,
         c.search_kind AS disaster_kind, l.class_label, c.geo_tags
  FROM canon c JOIN cur l USING (post_id)
  WHERE c.created_at IS NOT NULL)"""

# Enriched posts: labelled posts plus gazetteer spellings of their trimmed, matching geo tags.
ENRICHED_POSTS_CTE = LABELLED_POSTS_CTE + """,
tags AS (
  SELECT post_id, generate_subscripts(geo_tags, 1) AS pos, unnest(geo_tags) AS tag FROM lp),
gaz AS (SELECT lower(name) AS key, min(name) AS name FROM places GROUP BY 1),
locs AS (
  SELECT t.post_id, list(g.name ORDER BY t.pos) AS locations
  FROM tags t JOIN gaz g ON lower(trim(t.tag, E' \\t\\n\\r')) = g.key
  GROUP BY t.post_id),
ep AS (
  SELECT lp.* EXCLUDE (geo_tags), coalesce(locs.locations, []::VARCHAR[]) AS locations
  FROM lp LEFT JOIN locs USING (post_id))"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body
