"""Corpus statistics and text features as relational operators.

Documents are DataFrames with one row per ``tweet_id``. Term counting explodes token arrays and
aggregates; because the documents are already hash-partitioned by ``tweet_id``, per-document
aggregations and windows reuse that partitioning and do not shuffle again. Corpus-wide counts
use partial aggregation, so frequent terms never pile up in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.operators.ranking import global_rank
from textpulse.operators.topk import top_k


def stop_set(stop_words: DataFrame) -> list[str]:
    """Lower-cased words of all stop-word lists together (one list for all rows)."""
    return sorted({r[0] for r in stop_words.select(F.lower("word")).distinct().collect() if r[0] is not None})


def ngram_terms(text: Column | str, stop: list[str]) -> Column:
    """Word tokens minus stop words, followed by adjacent bigrams of the remaining tokens."""
    return tx.with_bigrams(tx.remove_words(tx.word_tokens(text), stop))


def term_frequencies(docs: DataFrame, terms_col: str = "terms") -> DataFrame:
    """(tweet_id, term, tf) for every term occurring in a document."""
    return docs.select("tweet_id", F.explode(terms_col).alias("term")).groupBy("tweet_id", "term").agg(
        F.count(F.lit(1)).alias("tf"))


def document_frequencies(tf: DataFrame, n_docs: int, min_df: float = 1, max_df: float = 1.0) -> DataFrame:
    """(term, df, df_share, cf) with df >= min_df and df <= max_df (int: absolute; float < 1: share)."""
    lo = min_df if isinstance(min_df, int) else math.ceil(min_df * n_docs)
    hi_share = max_df if isinstance(max_df, float) else max_df / max(n_docs, 1)
    agg = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))
    return agg.filter((F.col("df") >= lo) & (F.col("df") <= F.lit(hi_share) * F.lit(n_docs))).select(
        "term", "df", (F.col("df") / F.lit(n_docs)).alias("df_share"), "cf")


def vocabulary(tf: DataFrame, n_docs: int, size: int = 10_000, max_df: float = 0.9, min_df: int = 1) -> DataFrame:
    """(term, term_index, cf, df): the ``size`` most frequent terms (total count desc, then term)
    among terms in at least ``min_df`` documents and at most a share of ``max_df`` of them."""
    dfs = document_frequencies(tf, n_docs, min_df, max_df)
    top = top_k(dfs, [F.col("cf").desc(), F.col("term")], size, rank_col="r")
    return top.select("term", (F.col("r") - 1).cast("int").alias("term_index"), "cf", "df")


def tfidf_weights(tf: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed tf-idf (idf = ln((1+N)/(1+df)) + 1), L2-normalised per document, over the vocabulary.

    The vocabulary is bounded by its size parameter and broadcast.
    """
    idf = vocab.select("term", (F.log((1 + F.lit(n_docs)) / (1 + F.col("df"))) + 1).alias("idf"))
    raw = tf.join(F.broadcast(idf), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("tweet_id")))
    return raw.select("tweet_id", "term", "tf", "idf", (F.col("raw") / norm).alias("weight"))


def token_counts(tokens: DataFrame, n: int = 50) -> DataFrame:
    """The n most common tokens (ties by token) with the number of distinct tokens on every row."""
    counts = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    n_distinct = counts.count()
    return top_k(counts, [F.col("n").desc(), F.col("token")], n).select(
        "token", "n", F.col("rank").cast("int").alias("rank"), F.lit(n_distinct).cast("long").alias("n_distinct"))


def rank_frequency(tokens: DataFrame) -> DataFrame:
    """Zipf curve: every distinct token with its rank, share of all occurrences and running share."""
    counts = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_rank(counts, [F.col("n").desc(), F.col("token")], "rank", cum_of="n", cum_col="cum")
    total_n = counts.agg(F.sum("n")).first()[0] or 0
    return ranked.select("token", "rank", "n", (F.col("n") / F.lit(total_n)).alias("share"),
                         (F.col("cum") / F.lit(total_n)).alias("cum_share"))


def collocation_scores(tokens: DataFrame, min_count: int = 20, threshold: float = 10.0) -> DataFrame:
    """Adjacent pairs scored (n_ab - min_count) * V / (n_a * n_b), kept when above the threshold."""
    uni = tokens.select(F.explode("tokens").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    v = uni.count()
    pairs = tokens.select(F.explode(F.transform(
        F.when(F.size("tokens") >= 2, F.sequence(F.lit(1), F.size("tokens") - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.element_at("tokens", i).alias("a"), F.element_at("tokens", i + 1).alias("b")),
    )).alias("p")).groupBy(F.col("p.a").alias("token_a"), F.col("p.b").alias("token_b")).agg(
        F.count(F.lit(1)).alias("n_ab"))
    scored = (
        pairs.join(uni.select(F.col("t").alias("token_a"), F.col("n").alias("n_a")), "token_a")
        .join(uni.select(F.col("t").alias("token_b"), F.col("n").alias("n_b")), "token_b")
        .withColumn("score", (F.col("n_ab") - F.lit(min_count)) * F.lit(v) / (F.col("n_a") * F.col("n_b")))
    )
    return scored.filter(F.col("score") > threshold).select(
        "token_a", "token_b", "n_ab", "n_a", "n_b", "score", F.concat_ws("_", "token_a", "token_b").alias("phrase"))


def filter_extremes(docs: DataFrame, n_docs: int, no_below: int = 5, no_above: float = 0.2) -> DataFrame:
    """Topic dictionary: (token, term_id, df) for tokens in >= no_below and <= no_above·N documents;
    ids follow ascending code-point order of the token."""
    df = docs.select("tweet_id", F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("df"))
    kept = df.filter((F.col("df") >= no_below) & (F.col("df") <= F.lit(no_above) * F.lit(n_docs)))
    ranked = global_rank(kept, [F.col("token")], "r")
    return ranked.select("token", (F.col("r") - 1).cast("int").alias("term_id"), "df")


def bag_of_words(docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per document: sorted (term_id, n) pairs of dictionary tokens and their total."""
    toks = docs.select("tweet_id", F.explode("tokens").alias("token"))
    counts = toks.join(dictionary.select("token", "term_id"), "token").groupBy("tweet_id", "term_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_doc = counts.groupBy("tweet_id").agg(
        F.array_sort(F.collect_list(F.struct("term_id", "n"))).alias("bow"), F.sum("n").alias("n_tokens"))
    empty = F.array().cast("array<struct<term_id:int,n:bigint>>")
    return docs.select("tweet_id").join(per_doc, "tweet_id", "left").select(
        "tweet_id", F.coalesce("bow", empty).alias("bow"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))


def length_stats(texts: DataFrame, by: str = "disaster_type") -> DataFrame:
    """Character-length statistics per group plus an 'all' row (one rollup aggregation)."""
    ln = F.length("tweet_text")
    q = F.percentile(ln.cast("double"), F.array(F.lit(0.5), F.lit(0.01), F.lit(0.99)))
    agg = texts.filter(F.col("tweet_text").isNotNull()).rollup(by).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg(ln).alias("mean_len"), q.alias("q"),
        F.stddev_pop(ln).alias("std_len"), F.grouping(by).alias("g"))
    return agg.select(
        F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col(by)).alias(by), "n_docs", "mean_len",
        F.col("q")[0].alias("median_len"), "std_len", F.col("q")[1].alias("q01_len"), F.col("q")[2].alias("q99_len"))


def length_histogram(texts: DataFrame, bins: int = 1000) -> DataFrame:
    """Equal-width histogram of character lengths over [min, max]; only non-empty bins."""
    ln = F.length("tweet_text")
    vals = texts.filter(F.col("tweet_text").isNotNull()).select(ln.alias("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        return vals.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
    w = (hi - lo) / bins
    b = F.lit(0) if hi == lo else F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("bin", (F.lit(float(lo)) + F.col("bin") * F.lit(w)).alias("lower"),
                         (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(w)).alias("upper"), "n")


def umass_coherence(docs: DataFrame, keywords: DataFrame, top_n: int = 150) -> DataFrame:
    """UMass coherence per (disaster_type, topic) of keyword lists over each type's documents.

    ``docs``: (disaster_type, tweet_id, tokens); ``keywords``: (disaster_type, topic, rank, term).
    Co-document counts are taken only over keyword terms of the document's type (a bounded list
    per type), so a document contributes at most pairs of the keywords it contains.
    """
    kw = keywords.filter(F.col("rank") <= top_n).select("disaster_type", "topic", "rank", F.col("term").alias("w"))
    vocab = kw.select("disaster_type", "w").distinct()
    dw = docs.select("disaster_type", "tweet_id", F.explode(F.array_distinct("tokens")).alias("w")).join(
        vocab, ["disaster_type", "w"])
    d1 = dw.groupBy("disaster_type", "w").agg(F.count(F.lit(1)).alias("d"))
    sets = dw.groupBy("disaster_type", "tweet_id").agg(F.array_sort(F.collect_list("w")).alias("ws"))
    pairs = sets.select("disaster_type", F.explode(F.flatten(F.transform(
        "ws", lambda x, i: F.transform(F.slice("ws", i + 2, F.size("ws")), lambda y: F.struct(x.alias("x"), y.alias("y")))
    ))).alias("p"))
    d2 = pairs.groupBy("disaster_type", F.col("p.x").alias("x"), F.col("p.y").alias("y")).agg(
        F.count(F.lit(1)).alias("dxy"))
    a = kw.alias("a")
    b = kw.alias("b")
    tp = a.join(b, (F.col("a.disaster_type") == F.col("b.disaster_type")) & (F.col("a.topic") == F.col("b.topic"))
                & (F.col("b.rank") < F.col("a.rank"))).select(
        F.col("a.disaster_type").alias("disaster_type"), F.col("a.topic").alias("topic"),
        F.col("a.w").alias("wi"), F.col("b.w").alias("wj"))
    tp = tp.join(d1.select("disaster_type", F.col("w").alias("wj"), "d"), ["disaster_type", "wj"])
    co = d2.select(F.col("disaster_type").alias("dt2"), "x", "y", "dxy")
    tp = tp.join(co, (F.col("disaster_type") == F.col("dt2")) & (F.least("wi", "wj") == F.col("x"))
                 & (F.greatest("wi", "wj") == F.col("y")), "left")
    scored = tp.select("disaster_type", "topic",
                       F.log((F.coalesce("dxy", F.lit(0)) + 1) / F.col("d")).alias("s"))
    per_topic = scored.groupBy("disaster_type", "topic").agg(F.avg("s").alias("coherence"))
    topics = kw.select("disaster_type", "topic").distinct()
    out = topics.join(per_topic, ["disaster_type", "topic"], "left")
    return out.withColumn("mean_coherence", F.avg("coherence").over(Window.partitionBy("disaster_type")))


def mean_embedding(docs: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """Mean word vector (as doubles) over a document's in-vocabulary tokens; zeros when none."""
    vec = vectors.select("term", F.transform("vector", lambda x: x.cast("double")).alias("v"))
    hits = docs.select("tweet_id", F.explode("tokens").alias("term")).join(vec, "term")
    zeros = F.array_repeat(F.lit(0.0), dim)
    sums = hits.groupBy("tweet_id").agg(
        F.aggregate(F.collect_list("v"), zeros, lambda acc, x: F.zip_with(acc, x, lambda p, q: p + q)).alias("s"),
        F.count(F.lit(1)).alias("n_known"))
    out = docs.select("tweet_id").join(sums, "tweet_id", "left")
    return out.select(
        "tweet_id",
        F.when(F.col("n_known").isNull(), zeros).otherwise(
            F.transform("s", lambda x: x / F.col("n_known"))).alias("vector"),
        F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"))
