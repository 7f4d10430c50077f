"""Places: gazetteer matching in post texts and geocoding of tagged place values.

Both replace per-row model calls (named-entity recognition, a web geocoder) by joins against the
gazetteer table, which is small by design and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.functions.text import alnum_tokens
from textpulse.operators.enrich import empty_strings, strip_ws


def gazetteer_ngrams(places: DataFrame) -> DataFrame:
    """(key = lower-cased name tokens joined by one space, n = token count, name)."""
    toks = places.select("name", alnum_tokens("name").alias("t")).filter(F.size("t") > 0)
    return toks.groupBy(F.array_join("t", " ").alias("key"), F.size("t").alias("n")).agg(
        F.min("name").alias("name"))


def extract_locations(posts: DataFrame, places: DataFrame) -> DataFrame:
    """Place names found in each post's text, in text order, repeats kept (one row per post with text).

    Texts are split into runs of letters or digits; every n-gram up to the longest place name is
    looked up in the broadcast gazetteer. At each position the longest name wins, and matching
    resumes after it (a left-to-right fold over the sorted candidates, run per row in the JVM).
    """
    gaz = gazetteer_ngrams(places)
    max_n = gaz.agg(F.max("n")).first()[0] or 0
    with_text = posts.filter(F.col("text").isNotNull()).select("post_id", alnum_tokens("text").alias("tok"))
    if max_n == 0:
        return with_text.select("post_id", empty_strings().alias("locations"))
    grams = with_text.select(
        "post_id",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("tok"), F.lit(1))),
            lambda i: F.transform(
                F.filter(F.sequence(F.lit(1), F.lit(max_n)), lambda n: i + n - 1 <= F.size("tok")),
                lambda n: F.struct(i.alias("pos"), n.alias("n"),
                                   F.array_join(F.slice("tok", i, n), " ").alias("key")),
            ),
        ))).alias("g"),
    ).select("post_id", "g.pos", "g.n", "g.key")
    hits = grams.join(gaz, ["key", "n"])
    cands = hits.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", (-F.col("n")).alias("neg_n"), "n", "name"))).alias("c"))
    chosen = cands.select(
        "post_id",
        F.aggregate(
            "c",
            F.struct(F.lit(0).alias("next"), empty_strings().alias("out")),
            lambda acc, m: F.when(
                m["pos"] >= acc["next"],
                F.struct((m["pos"] + m["n"]).alias("next"), F.concat(acc["out"], F.array(m["name"])).alias("out")),
            ).otherwise(acc),
        )["out"].alias("found"),
    )
    return with_text.join(chosen, "post_id", "left").select(
        "post_id", F.coalesce("found", empty_strings()).alias("locations"))


def geocode_place_values(raw: DataFrame, places: DataFrame) -> DataFrame:
    """Every distinct trimmed tag value (not empty, not a handle) with its gazetteer record.

    n_posts = distinct posts carrying the value; the distinct count is computed as a two-level
    aggregation (value, post) then value, so a very popular place does not load one task.
    """
    values = (
        raw.select("post_id", F.explode("geo_tags").alias("tag"))
        .select("post_id", strip_ws(F.col("tag")).alias("place_value"))
        .filter((F.length("place_value") > 0) & ~F.col("place_value").startswith("@"))
    )
    counts = values.groupBy("place_value").agg(F.countDistinct("post_id").alias("n_posts"))
    gaz = places.select(F.lower("name").alias("key"), "name", "address", "latitude", "longitude", "altitude")
    return counts.join(gaz, F.lower(F.col("place_value")) == F.col("key"), "left").select(
        "place_value", "name", "address", "latitude", "longitude", "altitude", "n_posts")

