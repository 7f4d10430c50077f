"""Jobs over stored topic mixtures and term vectors: dominant topics, representatives, neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.operators import topics as tp
from textpulse.sources.corpus import text_documents
from textpulse.sources.tables import read_table

# Terms in a block of the nearest-term search: two blocks and their products take about 70 MB.
BLOCK_TERMS = 2048


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant topic of each corpus document with its weight."""
    return tp.dominant_topic(read_table(spark, data_dir, "doc_topics"))


def confident_topic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose largest topic weight exceeds 0.35, with that topic."""
    return tp.confident_rows(read_table(spark, data_dir, "doc_topics"), 0.35)


def representative_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per disaster type and topic, the document with the highest weight, with its text."""
    best = tp.representative_docs(read_table(spark, data_dir, "doc_topics"))
    texts = read_table(spark, data_dir, "labelled_posts").filter(F.col("tweet_text").isNotNull()).groupBy(
        "tweet_id").agg(F.min("tweet_text").alias("text"))
    return best.join(texts, "tweet_id", "left").select("disaster_type", "topic", "tweet_id", "weight", "text")


def length_stats_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-length statistics of the documents of each dominant topic."""
    texts = text_documents(read_table(spark, data_dir, "labelled_posts"))
    docs = dominant_topic(spark, data_dir).join(texts, "tweet_id").withColumn("len", F.length("tweet_text"))
    points = F.percentile(F.col("len").cast("double"), F.array(F.lit(0.5), F.lit(0.01), F.lit(0.99)))
    stats = docs.groupBy("disaster_type", "topic").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("len").alias("mean_len"), F.stddev_pop("len").alias("std_len"), points.alias("q"))
    return stats.select("disaster_type", "topic", "n_docs", "mean_len", F.col("q")[0].alias("median_len"), "std_len",
                        F.col("q")[1].alias("q01_len"), F.col("q")[2].alias("q99_len"))


def _split_mixtures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    mix = read_table(spark, data_dir, "doc_topics")
    split = read_table(spark, data_dir, "labelled_posts").groupBy("tweet_id").agg(F.min("split").alias("split"))
    tagged = mix.join(split, "tweet_id")
    return tagged.filter(F.col("split") == "test"), tagged.filter(F.col("split") == "train")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest training documents of the same type for each test document, in topic space."""
    queries, cands = _split_mixtures(spark, data_dir)
    return tp.nearest_documents(queries, cands, 5)


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority label of the five nearest training documents (ties: smaller summed distance, then label)."""
    queries, cands = _split_mixtures(spark, data_dir)
    nn = tp.nearest_documents(queries, cands, 5)
    labels = read_table(spark, data_dir, "labelled_posts").filter(F.col("class_label").isNotNull()).groupBy(
        "tweet_id").agg(F.min("class_label").alias("class_label"))
    votes = nn.join(labels.withColumnRenamed("tweet_id", "neighbour_id"), "neighbour_id").groupBy(
        "query_id", "class_label").agg(F.count(F.lit(1)).alias("n_votes"), F.sum("distance").alias("dist"))
    best = votes.groupBy("query_id").agg(F.min_by(F.struct("class_label", "n_votes"), F.struct(
        -F.col("n_votes"), F.col("dist"), F.col("class_label"))).alias("b"))
    q = queries.select(F.col("tweet_id").alias("query_id"))
    out = q.join(best, "query_id", "left").join(
        labels.withColumnRenamed("tweet_id", "query_id").withColumnRenamed("class_label", "true_label"), "query_id", "left")
    return out.select(F.col("query_id").alias("tweet_id"), "true_label", F.col("b.class_label").alias("predicted_label"),
                      F.coalesce(F.col("b.n_votes"), F.lit(0)).cast("long").alias("n_votes"))


def similar_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten nearest terms of each term by cosine similarity of word vectors.

    The terms are dealt into blocks of about ``BLOCK_TERMS``. A task multiplies two blocks and keeps
    the best ``n`` of the second for each term of the first.
    """
    vectors = read_table(spark, data_dir, "word_vectors").select("term", F.col("vector").cast("array<double>").alias("vector"))
    blocks = -(-vectors.count() // BLOCK_TERMS) or 1
    own, all_blocks = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"), F.sequence(F.lit(0), F.lit(blocks - 1))
    terms = vectors.select("*", own.alias("a"), F.explode(all_blocks).alias("b")).groupBy("a", "b")
    others = vectors.select("*", own.alias("b"), F.explode(all_blocks).alias("a")).groupBy("a", "b")

    def unit(rows: pd.DataFrame) -> np.ndarray:
        x = np.stack(rows["vector"])
        norms = np.linalg.norm(x, axis=1, keepdims=True)
        return np.divide(x, norms, out=np.zeros_like(x), where=norms > 0)

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"term": [], "neighbour": [], "similarity": []})
        right = right.sort_values("term")
        likeness = unit(left) @ unit(right).T
        # One more than needed, because a term finds itself as well.
        at = np.argsort(-likeness, axis=1, kind="stable")[:, :n + 1]
        found = pd.DataFrame({"term": np.repeat(left["term"].to_numpy(), at.shape[1]), "neighbour": right["term"].to_numpy()[at.ravel()],
                              "similarity": np.take_along_axis(likeness, at, axis=1).ravel()})
        return found[found["term"] != found["neighbour"]]

    found = terms.cogroup(others).applyInPandas(best, "term string, neighbour string, similarity double")
    order = Window.partitionBy("term").orderBy(F.col("similarity").desc(), "neighbour")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)



# Reference SQL (DuckDB) of some of the jobs above, used by the tests. The neighbour search is
# checked against the brute-force comparison of every test document with every training document.
_SPLIT_MIXTURES = """
sp AS (SELECT tweet_id, min(split) AS split FROM labelled_posts GROUP BY 1),
mx AS (SELECT d.tweet_id, d.disaster_type, d.mixture, sp.split FROM doc_topics d JOIN sp USING (tweet_id))"""

SIMILAR_DOCUMENTS_SQL = "WITH " + _SPLIT_MIXTURES + """,
pairs AS (SELECT q.tweet_id AS query_id, c.tweet_id AS neighbour_id,
                 sqrt(list_sum(list_transform(list_zip(q.mixture, c.mixture), lambda z: (z[1] - z[2]) ^ 2)))
                   AS distance
          FROM mx q JOIN mx c ON q.disaster_type = c.disaster_type AND q.split = 'test' AND c.split = 'train'),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank FROM pairs)
SELECT query_id, neighbour_id, distance, rank::INT AS rank FROM r WHERE rank <= 5"""

DOMINANT_TOPIC_SQL = """
WITH r AS (SELECT tweet_id, disaster_type, mixture,
                  list_transform(mixture, lambda x: round(x::DECIMAL(18, 6), 2)) AS rm FROM doc_topics)
SELECT tweet_id, disaster_type, (list_position(rm, list_max(rm)) - 1)::INT AS topic,
       round(mixture[list_position(rm, list_max(rm))]::DECIMAL(18, 6), 4)::DOUBLE AS contribution FROM r"""

LENGTH_STATS_PER_TOPIC_SQL = "WITH topics AS (" + DOMINANT_TOPIC_SQL + """),
texts AS (SELECT tweet_id, min(tweet_text) AS text FROM labelled_posts WHERE tweet_text IS NOT NULL GROUP BY 1)
SELECT disaster_type, topic, count(*) AS n_docs, avg(length(text)) AS mean_len, quantile_cont(length(text), 0.5) AS median_len,
       stddev_pop(length(text)) AS std_len, quantile_cont(length(text), 0.01) AS q01_len,
       quantile_cont(length(text), 0.99) AS q99_len
FROM topics JOIN texts USING (tweet_id) GROUP BY ALL"""

CONFIDENT_TOPIC_ROWS_SQL = """
SELECT tweet_id, disaster_type, (list_position(mixture, list_max(mixture)) - 1)::INT AS topic,
       list_max(mixture) AS max_weight
FROM doc_topics WHERE list_max(mixture) > 0.35"""

REPRESENTATIVE_DOC_SQL = """
WITH w AS (SELECT disaster_type, tweet_id, (generate_subscripts(mixture, 1) - 1)::INT AS topic,
                  round(unnest(mixture)::DECIMAL(18, 6), 4)::DOUBLE AS weight FROM doc_topics),
b AS (SELECT disaster_type, topic, arg_min(tweet_id, (-weight, tweet_id)) AS tweet_id, max(weight) AS weight
      FROM w GROUP BY ALL),
t AS (SELECT tweet_id, min(tweet_text) AS text FROM labelled_posts WHERE tweet_text IS NOT NULL GROUP BY 1)
SELECT b.disaster_type, b.topic, b.tweet_id, b.weight, t.text FROM b LEFT JOIN t USING (tweet_id)"""

SIMILAR_TERMS_SQL = """
WITH v AS (SELECT term, vector::DOUBLE[] AS x, sqrt(list_sum(list_transform(vector::DOUBLE[], lambda a: a * a))) AS nx
           FROM word_vectors),
s AS (SELECT a.term, b.term AS neighbour,
             CASE WHEN a.nx = 0 OR b.nx = 0 THEN 0.0 ELSE list_dot_product(a.x, b.x) / (a.nx * b.nx) END AS similarity
      FROM v a JOIN v b ON a.term <> b.term),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY similarity DESC, neighbour) AS rank FROM s)
SELECT term, neighbour, similarity, rank::INT AS rank FROM r WHERE rank <= 10"""

KNN_CLASSIFY_SQL = "WITH nn AS (" + SIMILAR_DOCUMENTS_SQL + "),\n" + _SPLIT_MIXTURES.strip() + """,
lab AS (SELECT tweet_id, min(class_label) AS class_label FROM labelled_posts WHERE class_label IS NOT NULL
        GROUP BY 1),
votes AS (SELECT nn.query_id, lab.class_label, count(*) AS n_votes, sum(nn.distance) AS dist
          FROM nn JOIN lab ON lab.tweet_id = nn.neighbour_id GROUP BY ALL),
best AS (SELECT query_id, arg_min(class_label, (-n_votes, dist, class_label)) AS predicted_label,
                max(n_votes) AS n_votes FROM votes GROUP BY 1)
SELECT q.tweet_id, lab.class_label AS true_label, best.predicted_label, coalesce(best.n_votes, 0) AS n_votes
FROM mx q LEFT JOIN best ON best.query_id = q.tweet_id LEFT JOIN lab ON lab.tweet_id = q.tweet_id
WHERE q.split = 'test'"""
