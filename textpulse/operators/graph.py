"""Place co-mention graph: edges, node weights, heaviest pairs and example posts.

Pairs are generated inside each post with higher-order array functions (no self-join and no
shuffle): the post's listed places are counted, and every pair of distinct places x > y gets the
product of their counts, which equals the number of position pairs (i, j) holding x and y. Only
the final sum per (class, x, y) shuffles, after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textpulse.operators.topk import top_k_per_group
from textpulse.sources.tables import new_output_dir, write_parquet


def location_pairs(posts: DataFrame, listed: list[str]) -> DataFrame:
    """Edges (class_label, location_x > location_y, n_pairs) among the listed places."""
    kept = F.filter("locations", lambda x: x.isin(listed))
    counted = F.transform(
        F.array_distinct(F.col("_kept")),
        lambda d: F.struct(d.alias("loc"), F.size(F.filter(F.col("_kept"), lambda a: a == d)).alias("c")),
    )
    pairs = F.flatten(F.transform(
        F.col("_counts"),
        lambda a: F.transform(
            F.filter(F.col("_counts"), lambda b: a["loc"] > b["loc"]),
            lambda b: F.struct(a["loc"].alias("x"), b["loc"].alias("y"), (a["c"] * b["c"]).alias("n")),
        ),
    ))
    exploded = (
        posts.select("class_label", kept.alias("_kept"))
        .filter(F.size("_kept") >= 2)
        .withColumn("_counts", counted)
        .select("class_label", F.explode(pairs).alias("p"))
    )
    return exploded.groupBy("class_label", F.col("p.x").alias("location_x"), F.col("p.y").alias("location_y")).agg(
        F.sum("p.n").cast("long").alias("n_pairs"))


def location_nodes(edges: DataFrame) -> DataFrame:
    """Per (class, place): summed n_pairs of the incident edges (weight) and their number (degree)."""
    ends = edges.select("class_label", F.col("location_x").alias("location"), "n_pairs").unionByName(
        edges.select("class_label", F.col("location_y").alias("location"), "n_pairs"))
    return ends.groupBy("class_label", "location").agg(
        F.sum("n_pairs").cast("long").alias("weight"), F.count(F.lit(1)).alias("degree"))


def top_location_pairs(edges: DataFrame, k: int = 1) -> DataFrame:
    """Per class, the k heaviest edges (ties by location_x, location_y)."""
    w = Window.partitionBy("class_label").orderBy(F.col("n_pairs").desc(), "location_x", "location_y")
    return edges.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int"))


def posts_for_pair(posts: DataFrame, top_pairs: DataFrame, n: int = 5) -> DataFrame:
    """Per class, n posts holding both places of the class's top pair (smallest md5 of post_id).

    The pairs table has at most one row per class and rank, so it is broadcast.
    """
    pairs = F.broadcast(top_pairs.select("class_label", "location_x", "location_y"))
    hits = posts.join(pairs, "class_label").filter(
        F.array_contains("locations", F.col("location_x")) & F.array_contains("locations", F.col("location_y"))
    ).withColumn("_h", F.md5(F.col("post_id").cast("string")))
    picked = top_k_per_group(hits, ["class_label", "location_x", "location_y"], [F.col("_h"), F.col("post_id")], n,
                             salt_by=["post_id"])
    return picked.select("class_label", "location_x", "location_y", "post_id", "text", "locations")


def class_subgraph(edges: DataFrame, class_label: str) -> DataFrame:
    """The edges of one class (empty when the class has none): (location_x, location_y, n_pairs)."""
    return edges.filter(F.col("class_label") == F.lit(class_label)).select("location_x", "location_y", "n_pairs")


def place_partners(posts: DataFrame) -> DataFrame:
    """(disaster_kind, location, n_posts, partner, n_together): each place with the one most mentioned beside it.

    A post counts once per place. Pairs form inside each post, between its distinct places.
    """
    places = posts.select("disaster_kind", F.array_distinct("locations").alias("places"))
    counts = places.select("disaster_kind", F.explode("places").alias("location")).groupBy("disaster_kind", "location").agg(
        F.count(F.lit(1)).alias("n_posts"))
    both = places.where(F.size("places") > 1).select("disaster_kind", "places", F.explode("places").alias("location")).select(
        "disaster_kind", "location", F.explode("places").alias("partner")).where("location != partner")
    best = both.groupBy("disaster_kind", "location", "partner").agg(F.count(F.lit(1)).alias("n")).groupBy("disaster_kind", "location").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "partner")).alias("best"))
    return counts.join(best, ["disaster_kind", "location"], "left").select(
        "disaster_kind", "location", "n_posts", F.col("best.partner").alias("partner"), F.coalesce(-F.col("best.n"), F.lit(0)).alias("n_together"))


def partner_networks(partners: DataFrame) -> DataFrame:
    """Add ``main_location``: the most mentioned place among all that partner links connect.

    Following partners, the counts of common posts never fall, and ties go by name. So every path ends
    in two places that are each other's partner, and the smaller name of these stands for the network.
    Each step doubles the stretch that a place has followed.
    """
    spark, keys = partners.sparkSession, ["disaster_kind", "location"]
    partners = write_parquet(partners, new_output_dir(spark, "place-partners"))
    back = partners.select("disaster_kind", F.col("location").alias("partner"), F.col("partner").alias("back"))
    ends = F.col("partner").isNull() | ((F.col("back") == F.col("location")) & (F.col("location") < F.col("partner")))
    paths = partners.join(back, ["disaster_kind", "partner"], "left").select(*keys, F.when(ends, F.col("location")).otherwise(F.col("partner")).alias("to"))
    moved = True
    while moved:
        further = paths.select("disaster_kind", F.col("location").alias("to"), F.col("to").alias("next"))
        paths = write_parquet(paths.join(further, ["disaster_kind", "to"]).select(*keys, F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")),
                              new_output_dir(spark, "place-paths"))
        moved = not paths.where("moved").isEmpty()
    named = partners.join(paths.drop("moved"), keys)
    main = named.groupBy("disaster_kind", "to").agg(F.min(F.struct((-F.col("n_posts")).alias("n"), "location"))["location"].alias("main_location"))
    return named.join(main, ["disaster_kind", "to"]).select(*partners.columns, "main_location")
