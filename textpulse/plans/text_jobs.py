"""Text jobs over the labelled corpus: tokens, corpus statistics, vocabularies and features.

Per-row jobs keep one output row per corpus row (repeated rows included). Document-level jobs use
one document per tweet_id (the smallest text when an id has several rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.operators import features as ft
from textpulse.operators.coherence import cv_coherence as coherence_of
from textpulse.operators.ranking import global_rank
from textpulse.sources import corpus
from textpulse.sources.tables import new_output_dir, read_table, write_parquet

VOCAB_SIZE = 10_000
VOCAB_MAX_DF = 0.9


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_posts")


def _rows_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corpus(spark, data_dir).filter(F.col("tweet_text").isNotNull())


def clean_post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each corpus text for topic modelling."""
    return _rows_with_text(spark, data_dir).select("tweet_id", tx.clean_post_tokens("tweet_text").alias("tokens"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default word tokens (Unicode letters, digits, underscore; two or more) of each text."""
    return _rows_with_text(spark, data_dir).select("tweet_id", tx.word_tokens("tweet_text").alias("tokens"))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Social-media tokens of each text (links, tags and emoticons kept, handles removed)."""
    return _rows_with_text(spark, data_dir).select("tweet_id", tx.post_tokens("tweet_text").alias("tokens"))


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts with accents folded to their base letters."""
    return _rows_with_text(spark, data_dir).select("tweet_id", tx.strip_accents("tweet_text").alias("folded"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens without the words of any stop-word list."""
    stop = ft.stop_set(read_table(spark, data_dir, "stop_words"))
    return _rows_with_text(spark, data_dir).select(
        "tweet_id", tx.remove_words(tx.word_tokens("tweet_text"), stop).alias("tokens"))


def content_lemmas(docs: DataFrame, tokens: str, lemmas: DataFrame) -> DataFrame:
    """Map the words of column ``tokens`` to their lemmas; words of the lemma table that carry no content are dropped.

    A word is looked up as written, else in lower case; a word in neither form stays, in lower case.
    The other columns of ``docs`` must tell its rows apart.
    """
    others = [c for c in docs.columns if c != tokens]
    entry = F.struct(F.when(F.col("pos").isin("NOUN", "ADJ", "VERB", "ADV"), F.col("lemma")).alias("lemma"))
    written = lemmas.select(F.col("token").alias("word"), entry.alias("as_written"))
    lowered = lemmas.select(F.col("token").alias("lower_word"), entry.alias("in_lower_case"))
    words = docs.select(*others, F.posexplode_outer(tokens).alias("at", "word")).withColumn("lower_word", F.lower("word"))
    lemma = F.coalesce("as_written", "in_lower_case", F.struct(F.col("lower_word").alias("lemma")))["lemma"]
    found = words.join(written, "word", "left").join(lowered, "lower_word", "left").withColumn("found", lemma)
    kept = F.collect_list(F.when(F.col("found").isNotNull(), F.struct("at", "found")))
    return found.groupBy(*others).agg(F.transform(F.array_sort(kept), lambda x: x["found"]).alias(tokens))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas of the content words of each text."""
    rows = _rows_with_text(spark, data_dir).select("tweet_id", tx.lemma_tokens("tweet_text").alias("lemmas"))
    # Repeated rows stay apart by a number, which is stored so that it can't change.
    rows = write_parquet(rows.withColumn("row", F.monotonically_increasing_id()), new_output_dir(spark, "lemma-words"))
    return content_lemmas(rows, "lemmas", read_table(spark, data_dir, "lemmas")).select("tweet_id", "lemmas")


# Words of links and markup that say nothing about a topic.
LINK_WORDS = ("www", "tinyurl", "com", "https", "http", "amp", "bit", "bitly")


def with_phrases(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Append to each word list the same list with phrases merged, read from the left.

    ``words``: a stored table of (row, words), ``phrases``: (token_a, token_b). Adds ``tokens``.
    """
    pairs = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, 1 << 30).alias("b"))
    found = words.select("row", F.posexplode(pairs).alias("at", "p")).join(
        phrases, (F.col("p.a") == F.col("token_a")) & (F.col("p.b") == F.col("token_b"))).groupBy("row").agg(
        F.array_sort(F.collect_list("at")).alias("found"))
    # A word that ends one phrase can't begin the next.
    none = F.array().cast("array<int>")
    merged_at = F.aggregate(F.coalesce("found", none), none, lambda taken, at: F.when(
        F.array_contains(taken, at - 1), taken).otherwise(F.array_append(taken, at)))
    marked = words.join(found, "row", "left").withColumn("merged_at", merged_at)
    merged = F.transform("words", lambda w, i: F.when(
        F.array_contains("merged_at", i), F.concat(w, F.lit("_"), F.get("words", i + 1))).when(
        ~F.array_contains("merged_at", i - 1), w))
    return marked.withColumn("tokens", F.concat("words", F.filter(merged, lambda w: w.isNotNull()))).drop("found", "merged_at", "row")


def phrase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the event posts for topic modelling, followed by the same words with strong collocations merged."""
    stop = [*ft.stop_set(read_table(spark, data_dir, "stop_words")), *LINK_WORDS]
    text = F.regexp_replace(F.lower("tweet_text"), "<[^>]+>", "")
    text = F.regexp_replace(F.regexp_replace(text, r"\p{Punct}", " "), "[0-9]", "")
    words = F.filter(F.split(text, r"(?U)\s+"), lambda w: F.length(w) >= 3)
    rows = read_table(spark, data_dir, "event_posts").where("tweet_text is not null").select(
        "tweet_id", tx.remove_words(words, stop).alias("words"))
    rows = write_parquet(rows.withColumn("row", F.monotonically_increasing_id()), new_output_dir(spark, "phrase-words"))
    phrases = ft.collocation_scores(rows.select(F.col("words").alias("tokens")), 20, 10.0)
    return with_phrases(rows, phrases.select("token_a", "token_b")).select("tweet_id", "words", "tokens")


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams and adjacent bigrams of stop-word-free tokens of each text."""
    stop = ft.stop_set(read_table(spark, data_dir, "stop_words"))
    return _rows_with_text(spark, data_dir).select("tweet_id", ft.ngram_terms("tweet_text", stop).alias("terms"))


def _ngram_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = ft.stop_set(read_table(spark, data_dir, "stop_words"))
    docs = corpus.text_documents(_corpus(spark, data_dir))
    return docs.select("tweet_id", ft.ngram_terms("tweet_text", stop).alias("terms"))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each n-gram term in each corpus document."""
    return ft.term_frequencies(_ngram_docs(spark, data_dir))


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of each term, kept between 3 documents and 90 % of them."""
    docs = _ngram_docs(spark, data_dir)
    return ft.document_frequencies(ft.term_frequencies(docs), docs.count(), 3, 0.9)


def train_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split documents with text (smallest text per id) and their accent-folded n-gram terms."""
    rows = _corpus(spark, data_dir).filter(F.col("split") == "train")
    docs = corpus.text_documents(rows)
    folded = docs.select("tweet_id", tx.word_tokens(tx.strip_accents("tweet_text")).alias("tokens"))
    return folded.select("tweet_id", tx.with_bigrams("tokens").alias("terms"))


def vocabulary_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10000 most frequent train terms (in at most 90 % of train documents) with column index."""
    docs = train_documents(spark, data_dir).cache()
    return ft.vocabulary(ft.term_frequencies(docs), docs.count(), VOCAB_SIZE, VOCAB_MAX_DF)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalised tf-idf of train documents over the classifier vocabulary."""
    docs = train_documents(spark, data_dir).cache()
    n = docs.count()
    tf = ft.term_frequencies(docs)
    return ft.tfidf_weights(tf, ft.vocabulary(tf, n, VOCAB_SIZE, VOCAB_MAX_DF), n)


def _whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows_with_text(spark, data_dir).select(tx.whitespace_tokens("tweet_text").alias("tokens"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most common whitespace tokens and the number of distinct tokens."""
    return ft.token_counts(_whitespace_tokens(spark, data_dir), 50)


def rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all token occurrences by frequency rank (Zipf curve)."""
    return ft.rank_frequency(_whitespace_tokens(spark, data_dir))


def collocation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong adjacent word pairs (collocations) of the cleaned corpus."""
    toks = _rows_with_text(spark, data_dir).select(tx.clean_post_tokens("tweet_text").alias("tokens"))
    return ft.collocation_scores(toks, 20, 10.0)


def _clean_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = corpus.text_documents(_corpus(spark, data_dir))
    return docs.select("tweet_id", tx.clean_post_tokens("tweet_text").alias("tokens"))


def filter_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic dictionary: cleaned tokens in at least 5 documents and at most a fifth of them."""
    docs = _clean_docs(spark, data_dir).cache()
    return ft.filter_extremes(docs, docs.count(), 5, 0.2)


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document (term id, count) pairs over the topic dictionary."""
    docs = _clean_docs(spark, data_dir).cache()
    return ft.bag_of_words(docs, ft.filter_extremes(docs, docs.count(), 5, 0.2))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per split and disaster type."""
    counts = _corpus(spark, data_dir).groupBy("split", "disaster_type", "class_label").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("split", "disaster_type")
    return counts.select("split", "disaster_type", "class_label", "n",
                         (F.col("n") / F.sum("n").over(w)).alias("share"),
                         F.count("class_label").over(w).alias("n_classes"))


def doc_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-length statistics per disaster type and overall."""
    return ft.length_stats(_corpus(spark, data_dir), "disaster_type")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000-bin equal-width histogram of text lengths."""
    return ft.length_histogram(_corpus(spark, data_dir), 1000)


def keyword_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 topic keywords with their weight and their count in the type's texts."""
    kw = read_table(spark, data_dir, "topic_keywords").filter(F.col("rank") <= 10)
    counts = _rows_with_text(spark, data_dir).select(
        "disaster_type", F.explode(tx.word_tokens("tweet_text")).alias("token")).groupBy(
        "disaster_type", "token").agg(F.count(F.lit(1)).alias("corpus_count"))
    out = kw.join(counts, (kw.disaster_type == counts.disaster_type) & (F.lower(kw.term) == counts.token), "left")
    return out.select(kw.disaster_type, "topic", "rank", "term", "weight",
                      F.coalesce("corpus_count", F.lit(0)).cast("long").alias("corpus_count"))


def term_relevance(spark: SparkSession, data_dir: str, lam: float = 0.6) -> DataFrame:
    """Log probability, log lift and relevance of each topic keyword."""
    kw = read_table(spark, data_dir, "topic_keywords")
    toks = _rows_with_text(spark, data_dir).select(
        "disaster_type", F.explode(tx.clean_post_tokens("tweet_text")).alias("token"))
    counts = toks.groupBy("disaster_type", "token").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn("p", F.col("c") / F.sum("c").over(Window.partitionBy("disaster_type")))
    out = kw.join(counts, (kw.disaster_type == counts.disaster_type) & (F.lower(kw.term) == counts.token), "left")
    # ln(0) is minus infinity (a keyword with zero weight); Spark's log would give null
    def ln(x):
        return F.when(x == 0, F.lit(float("-inf"))).otherwise(F.log(x))
    logprob = ln(F.col("weight"))
    loglift = F.when(F.col("p") > 0, ln(F.col("weight") / F.col("p")))
    return out.select(kw.disaster_type, "topic", "term", logprob.alias("logprob"), loglift.alias("loglift"),
                      (F.lit(lam) * logprob + F.lit(1 - lam) * loglift).alias("relevance"))


def _type_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(disaster_type, tweet_id, tokens): the cleaned words of each type's documents, the smallest text per id."""
    per_type = _corpus(spark, data_dir).filter(F.col("tweet_text").isNotNull()).groupBy(
        "disaster_type", "tweet_id").agg(F.min("tweet_text").alias("tweet_text"))
    return per_type.select("disaster_type", "tweet_id", tx.clean_post_tokens("tweet_text").alias("tokens"))


def umass_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """UMass coherence of each stored keyword list over its disaster type's documents."""
    return ft.umass_coherence(_type_documents(spark, data_dir), read_table(spark, data_dir, "topic_keywords"), 150)


def cv_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """C_v coherence of each stored keyword list over sliding windows of its disaster type's documents."""
    return coherence_of(_type_documents(spark, data_dir), read_table(spark, data_dir, "topic_keywords"))


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary indices of each text's first 50 word tokens (0 = unknown)."""
    usable = corpus.usable_rows(_corpus(spark, data_dir))
    counts = usable.filter(F.col("split") == "train").select(
        F.explode(tx.word_tokens("tweet_text")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("c"))
    vocab = global_rank(counts, [F.col("c").desc(), F.col("token")], "idx").select("token", "idx")
    docs = usable.groupBy("tweet_id").agg(F.min("tweet_text").alias("tweet_text")).select(
        "tweet_id", tx.word_tokens("tweet_text").alias("tok"))
    pos = docs.select("tweet_id", F.posexplode(F.slice("tok", 1, 50)).alias("pos", "token"))
    coded = pos.join(vocab, "token", "left").groupBy("tweet_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", F.coalesce("idx", F.lit(0)).cast("int").alias("i")))).alias("s"))
    out = docs.join(coded, "tweet_id", "left")
    return out.select("tweet_id", F.coalesce(F.transform("s", lambda x: x["i"]), F.array().cast("array<int>")).alias("ids"),
                      F.size("tok").cast("int").alias("n_tokens"))


def mean_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of each document's in-vocabulary tokens."""
    vectors = read_table(spark, data_dir, "word_vectors")
    dim = len(vectors.select("vector").first()[0])
    docs = corpus.text_documents(_corpus(spark, data_dir)).select(
        "tweet_id", tx.word_tokens("tweet_text").alias("tokens"))
    return ft.mean_embedding(docs, vectors, dim)


# Reference SQL (DuckDB) of some of the jobs above, used by the tests.
_DOC_TERMS = r"""
stop AS (SELECT list(DISTINCT lower(word)) AS sw FROM stop_words),
docs AS (SELECT tweet_id, min(tweet_text) AS t FROM labelled_posts WHERE tweet_text IS NOT NULL GROUP BY 1),
toks AS (SELECT tweet_id, list_filter(regexp_extract_all(lower(t), '[\p{L}\p{N}_]{2,}'),
                                      lambda x: NOT list_contains(sw, x)) AS tok FROM docs, stop),
terms AS (SELECT tweet_id, unnest(list_concat(tok, [tok[i] || ' ' || tok[i + 1] FOR i IN range(1, len(tok))])) AS term
          FROM toks)"""

TERM_FREQUENCIES_SQL = "WITH " + _DOC_TERMS + "\nSELECT tweet_id, term, count(*) AS tf FROM terms GROUP BY ALL"

DOCUMENT_FREQUENCIES_SQL = "WITH " + _DOC_TERMS + """,
n AS (SELECT count(*) AS n FROM docs),
tf AS (SELECT tweet_id, term, count(*) AS tf FROM terms GROUP BY ALL)
SELECT term, count(*) AS df, count(*) / (SELECT n FROM n) AS df_share, sum(tf) AS cf FROM tf GROUP BY term
HAVING count(*) >= 3 AND count(*) <= 0.9 * (SELECT n FROM n)"""

TOKEN_COUNTS_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(tweet_text, '\s+')) AS token FROM labelled_posts
           WHERE tweet_text IS NOT NULL),
c AS (SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY 1)
SELECT token, n, row_number() OVER (ORDER BY n DESC, token) AS rank, (SELECT count(*) FROM c) AS n_distinct
FROM c ORDER BY n DESC, token LIMIT 50"""

LABEL_DISTRIBUTION_SQL = """
WITH c AS (SELECT split, disaster_type, class_label, count(*) AS n FROM labelled_posts GROUP BY ALL)
SELECT split, disaster_type, class_label, n, n / sum(n) OVER (PARTITION BY split, disaster_type) AS share,
       count(class_label) OVER (PARTITION BY split, disaster_type) AS n_classes FROM c"""

DOC_LENGTH_STATS_SQL = """
WITH v AS (SELECT disaster_type, length(tweet_text) AS l FROM labelled_posts WHERE tweet_text IS NOT NULL)
SELECT coalesce(disaster_type, 'all') AS disaster_type, count(*) AS n_docs, avg(l) AS mean_len,
       quantile_cont(l, 0.5) AS median_len, stddev_pop(l) AS std_len, quantile_cont(l, 0.01) AS q01_len,
       quantile_cont(l, 0.99) AS q99_len
FROM v GROUP BY ROLLUP (disaster_type)"""

FILTER_EXTREMES_SQL = r"""
WITH docs AS (SELECT tweet_id, min(tweet_text) AS t FROM labelled_posts WHERE tweet_text IS NOT NULL GROUP BY 1),
c1 AS (SELECT tweet_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '@\S*', '', 'g'),
        'http\S*', '', 'g'), '[^a-zA-Z]', ' ', 'g'), '([a-z])([A-Z])', '\1 \2', 'g') AS c FROM docs),
tk AS (SELECT DISTINCT tweet_id, lower(w) AS token FROM (SELECT tweet_id, unnest(regexp_split_to_array(c, '\s+')) AS w
       FROM c1) WHERE length(w) > 3),
df AS (SELECT token, count(*) AS df FROM tk GROUP BY 1)
SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS term_id, df FROM df
WHERE df >= 5 AND df <= 0.2 * (SELECT count(*) FROM docs)"""


WORD_TOKENS_SQL = r"""
SELECT tweet_id, regexp_extract_all(lower(tweet_text), '[\p{L}\p{N}_]{2,}') AS tokens
FROM labelled_posts WHERE tweet_text IS NOT NULL"""

RANK_FREQUENCY_SQL = r"""
WITH t AS (SELECT unnest(regexp_split_to_array(tweet_text, '\s+')) AS token FROM labelled_posts
           WHERE tweet_text IS NOT NULL),
c AS (SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY 1),
r AS (SELECT token, row_number() OVER (ORDER BY n DESC, token) AS rank, n,
             n / sum(n) OVER () AS share,
             sum(n) OVER (ORDER BY n DESC, token ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / sum(n) OVER () AS cum_share FROM c)
SELECT token, rank, n, share, cum_share FROM r"""

_STOP_TOKENS = r"""
stop AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
tk AS (SELECT tweet_id, list_filter(regexp_extract_all(lower(tweet_text), '[\p{L}\p{N}_]{2,}'),
                                    lambda x: NOT list_contains(stop.s, x)) AS tokens
       FROM labelled_posts JOIN stop ON true WHERE tweet_text IS NOT NULL)"""

REMOVE_STOP_WORDS_SQL = "WITH " + _STOP_TOKENS + "\nSELECT tweet_id, tokens FROM tk"

NGRAM_TERMS_SQL = "WITH " + _STOP_TOKENS + """
SELECT tweet_id, list_concat(tokens, [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS terms
FROM tk"""

BAG_OF_WORDS_SQL = r"""
WITH docs AS (SELECT tweet_id, min(tweet_text) AS t FROM labelled_posts WHERE tweet_text IS NOT NULL GROUP BY 1),
c1 AS (SELECT tweet_id, regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '@\S*', '', 'g'),
        'http\S*', '', 'g'), '[^a-zA-Z]', ' ', 'g'), '([a-z])([A-Z])', '\1 \2', 'g') AS c FROM docs),
tk AS (SELECT tweet_id, lower(w) AS token FROM (SELECT tweet_id, unnest(regexp_split_to_array(c, '\s+')) AS w
       FROM c1) WHERE length(w) > 3),
df AS (SELECT token, count(DISTINCT tweet_id) AS df FROM tk GROUP BY 1),
dict AS (SELECT token, (row_number() OVER (ORDER BY token) - 1)::INT AS term_id FROM df
         WHERE df >= 5 AND df <= 0.2 * (SELECT count(*) FROM docs)),
n AS (SELECT tweet_id, term_id, count(*) AS n FROM tk JOIN dict USING (token) GROUP BY ALL),
per AS (SELECT tweet_id, list({'term_id': term_id, 'n': n} ORDER BY term_id) AS bow, sum(n) AS n_tokens
        FROM n GROUP BY 1)
SELECT docs.tweet_id, coalesce(per.bow, []) AS bow, coalesce(per.n_tokens, 0)::BIGINT AS n_tokens
FROM docs LEFT JOIN per USING (tweet_id)"""

_USABLE = r"""
u AS (SELECT * FROM labelled_posts
      WHERE tweet_text IS NOT NULL AND regexp_replace(tweet_text, '^\s+|\s+$', '', 'g') <> ''
        AND class_label IS NOT NULL)"""

ENCODE_TOKENS_SQL = "WITH " + _USABLE + r""",
vocab AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS idx
          FROM (SELECT unnest(regexp_extract_all(lower(tweet_text), '[\p{L}\p{N}_]{2,}')) AS token FROM u
                WHERE split = 'train') GROUP BY token),
docs AS (SELECT tweet_id, regexp_extract_all(lower(min(tweet_text)), '[\p{L}\p{N}_]{2,}') AS tok FROM u GROUP BY 1),
pos AS (SELECT tweet_id, generate_subscripts(tok[1:50], 1) AS pos, unnest(tok[1:50]) AS token FROM docs),
coded AS (SELECT tweet_id, list(coalesce(idx, 0)::INT ORDER BY pos) AS ids FROM pos LEFT JOIN vocab USING (token)
          GROUP BY 1)
SELECT docs.tweet_id, coalesce(coded.ids, []::INT[]) AS ids, len(docs.tok)::INT AS n_tokens
FROM docs LEFT JOIN coded USING (tweet_id)"""

MEAN_EMBEDDING_SQL = r"""
WITH docs AS (SELECT tweet_id, regexp_extract_all(lower(min(tweet_text)), '[\p{L}\p{N}_]{2,}') AS tok
              FROM labelled_posts WHERE tweet_text IS NOT NULL GROUP BY 1),
hits AS (SELECT d.tweet_id, v.vector FROM (SELECT tweet_id, unnest(tok) AS term FROM docs) d
         JOIN word_vectors v USING (term)),
dims AS (SELECT tweet_id, generate_subscripts(vector, 1) AS dim, unnest(vector)::DOUBLE AS x FROM hits),
n AS (SELECT tweet_id, count(*) AS n_known FROM hits GROUP BY 1),
m AS (SELECT tweet_id, list(x ORDER BY dim) AS vector FROM (
        SELECT tweet_id, dim, sum(x) AS x FROM dims GROUP BY ALL) GROUP BY 1)
SELECT docs.tweet_id,
       CASE WHEN n.n_known IS NULL THEN list_transform(range(32), lambda i: 0.0::DOUBLE)
            ELSE list_transform(m.vector, lambda x: x / n.n_known) END AS vector,
       coalesce(n.n_known, 0) AS n_known
FROM docs LEFT JOIN n USING (tweet_id) LEFT JOIN m USING (tweet_id)"""

KEYWORD_IMPORTANCE_SQL = r"""
WITH t AS (SELECT disaster_type, unnest(regexp_extract_all(lower(tweet_text), '[\p{L}\p{N}_]{2,}')) AS token
           FROM labelled_posts WHERE tweet_text IS NOT NULL),
c AS (SELECT disaster_type, token, count(*) AS n FROM t GROUP BY ALL)
SELECT k.disaster_type, k.topic, k.rank, k.term, k.weight, coalesce(c.n, 0) AS corpus_count
FROM topic_keywords k LEFT JOIN c ON c.disaster_type = k.disaster_type AND c.token = lower(k.term)
WHERE k.rank <= 10"""

COLLOCATION_SCORES_SQL = r"""
WITH c1 AS (SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet_text, '@\S*', '', 'g'),
              'http\S*', '', 'g'), '[^a-zA-Z]', ' ', 'g'), '([a-z])([A-Z])', '\1 \2', 'g') AS c, row_number() OVER () AS d
            FROM labelled_posts WHERE tweet_text IS NOT NULL),
tk AS (SELECT d, list_transform(list_filter(regexp_split_to_array(c, '\s+'), lambda w: length(w) > 3),
                                lambda w: lower(w)) AS t FROM c1),
uni AS (SELECT token, count(*) AS n FROM (SELECT unnest(t) AS token FROM tk) GROUP BY 1),
v AS (SELECT count(*) AS v FROM uni),
pairs AS (SELECT a, b, count(*) AS n_ab FROM (
            SELECT unnest([{'a': t[i], 'b': t[i + 1]} FOR i IN range(1, len(t))], recursive := true) FROM tk)
          GROUP BY ALL)
SELECT p.a AS token_a, p.b AS token_b, p.n_ab, ua.n AS n_a, ub.n AS n_b,
       (p.n_ab - 20) * (SELECT v FROM v) / (ua.n * ub.n) AS score, p.a || '_' || p.b AS phrase
FROM pairs p JOIN uni ua ON ua.token = p.a JOIN uni ub ON ub.token = p.b
WHERE (p.n_ab - 20) * (SELECT v FROM v) / (ua.n * ub.n) > 10"""

# Cleaned tokens of every corpus row with text, in DuckDB SQL (see clean_post_tokens).
_CLEAN = r"""
c1 AS (SELECT tweet_id, disaster_type, tweet_text,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(tweet_text, '@\S*', '', 'g'),
              'http\S*', '', 'g'), '[^a-zA-Z]', ' ', 'g'), '([a-z])([A-Z])', '\1 \2', 'g') AS c
       FROM labelled_posts WHERE tweet_text IS NOT NULL),
clean AS (SELECT tweet_id, disaster_type, tweet_text,
                 list_transform(list_filter(regexp_split_to_array(c, '\s+'), lambda w: length(w) > 3),
                                lambda w: lower(w)) AS tokens FROM c1)"""

CLEAN_POST_TOKENS_SQL = "WITH " + _CLEAN + "\nSELECT tweet_id, tokens FROM clean"

TERM_RELEVANCE_SQL = "WITH " + _CLEAN + """,
occ AS (SELECT disaster_type, unnest(tokens) AS token FROM clean),
tot AS (SELECT disaster_type, count(*) AS total FROM occ GROUP BY 1),
cnt AS (SELECT disaster_type, token, count(*) AS n FROM occ GROUP BY ALL),
k AS (SELECT k.disaster_type, k.topic, k.term, ln(k.weight) AS logprob,
             CASE WHEN coalesce(cnt.n, 0) > 0 THEN ln(k.weight / (cnt.n / tot.total)) END AS loglift
      FROM topic_keywords k LEFT JOIN cnt ON cnt.disaster_type = k.disaster_type AND cnt.token = lower(k.term)
      LEFT JOIN tot ON tot.disaster_type = k.disaster_type)
SELECT disaster_type, topic, term, logprob, loglift, 0.6 * logprob + 0.4 * loglift AS relevance FROM k"""

UMASS_COHERENCE_SQL = r"""
WITH docs AS (SELECT disaster_type, tweet_id, min(tweet_text) AS t FROM labelled_posts
              WHERE tweet_text IS NOT NULL GROUP BY ALL),
c1 AS (SELECT disaster_type, tweet_id,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '@\S*', '', 'g'),
              'http\S*', '', 'g'), '[^a-zA-Z]', ' ', 'g'), '([a-z])([A-Z])', '\1 \2', 'g') AS c FROM docs),
dw AS (SELECT DISTINCT disaster_type, tweet_id, lower(w) AS w
       FROM (SELECT disaster_type, tweet_id, unnest(regexp_split_to_array(c, '\s+')) AS w FROM c1)
       WHERE length(w) > 3),
kw AS (SELECT disaster_type, topic, rank, term FROM topic_keywords WHERE rank <= 150),
kd AS (SELECT kw.disaster_type, kw.term, dw.tweet_id FROM (SELECT DISTINCT disaster_type, term FROM kw) kw
       JOIN dw ON dw.disaster_type = kw.disaster_type AND dw.w = kw.term),
d1 AS (SELECT disaster_type, term, count(*) AS d FROM kd GROUP BY ALL),
pairs AS (SELECT a.disaster_type, a.topic, a.term AS wi, b.term AS wj
          FROM kw a JOIN kw b ON a.disaster_type = b.disaster_type AND a.topic = b.topic AND b.rank < a.rank),
co AS (SELECT p.disaster_type, p.topic, p.wi, p.wj, count(y.tweet_id) AS dxy
       FROM pairs p LEFT JOIN kd x ON x.disaster_type = p.disaster_type AND x.term = p.wi
       LEFT JOIN kd y ON y.disaster_type = p.disaster_type AND y.term = p.wj AND y.tweet_id = x.tweet_id
       GROUP BY ALL),
s AS (SELECT co.disaster_type, co.topic, avg(ln((co.dxy + 1) / d1.d)) AS coherence
      FROM co JOIN d1 ON d1.disaster_type = co.disaster_type AND d1.term = co.wj GROUP BY ALL),
t AS (SELECT DISTINCT disaster_type, topic FROM kw),
o AS (SELECT t.disaster_type, t.topic, s.coherence FROM t LEFT JOIN s USING (disaster_type, topic))
SELECT disaster_type, topic, coherence, avg(coherence) OVER (PARTITION BY disaster_type) AS mean_coherence FROM o"""

CV_COHERENCE_SQL = r"""
WITH docs AS (SELECT disaster_type, tweet_id, min(tweet_text) AS t FROM labelled_posts
              WHERE tweet_text IS NOT NULL GROUP BY ALL),
c1 AS (SELECT disaster_type, tweet_id,
              regexp_replace(regexp_replace(regexp_replace(regexp_replace(t, '@\S*', '', 'g'),
              'http\S*', '', 'g'), '[^a-zA-Z]', ' ', 'g'), '([a-z])([A-Z])', '\1 \2', 'g') AS c FROM docs),
d AS (SELECT disaster_type, tweet_id, [lower(w) FOR w IN regexp_split_to_array(c, '\s+') IF length(w) > 3] AS words FROM c1),
win AS (SELECT disaster_type, tweet_id, s, list_slice(words, s, s + 109) AS held
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 109, 1) + 1)) AS s FROM d WHERE len(words) > 0)),
total AS (SELECT disaster_type, count(*) AS n FROM win GROUP BY ALL),
kw AS (SELECT DISTINCT disaster_type, topic, lower(term) AS w FROM topic_keywords),
hit AS (SELECT DISTINCT x.disaster_type, tweet_id, s, x.w
        FROM (SELECT disaster_type, tweet_id, s, unnest(held) AS w FROM win) x
        JOIN kw ON kw.disaster_type = x.disaster_type AND kw.w = x.w),
both_in AS (SELECT a.disaster_type, a.w, b.w AS v, count(*) / any_value(total.n) AS p
            FROM hit a JOIN hit b ON a.disaster_type = b.disaster_type AND a.tweet_id = b.tweet_id AND a.s = b.s
            JOIN total ON total.disaster_type = a.disaster_type GROUP BY a.disaster_type, a.w, b.w),
used AS (SELECT kw.*, p FROM kw JOIN both_in b ON b.disaster_type = kw.disaster_type AND b.w = kw.w AND b.v = kw.w),
sc AS (SELECT a.disaster_type, a.topic, a.w, b.w AS v, coalesce(x.p, 0) AS p,
              CASE WHEN x.p = 1 THEN 1 ELSE ln((coalesce(x.p, 0) + 1e-12) / (a.p * b.p)) / -ln(coalesce(x.p, 0) + 1e-12) END AS s
       FROM used a JOIN used b ON a.disaster_type = b.disaster_type AND a.topic = b.topic
       LEFT JOIN both_in x ON x.disaster_type = a.disaster_type AND x.w = a.w AND x.v = b.w),
tv AS (SELECT disaster_type, topic, v, sum(s) AS t FROM sc GROUP BY ALL),
co AS (SELECT disaster_type, topic, w, sum(s * t) / sqrt(sum(s * s) * sum(t * t)) AS c
       FROM sc JOIN tv USING (disaster_type, topic, v) GROUP BY ALL)
SELECT k.disaster_type, k.topic, count(c) AS n_keywords, avg(c) AS coherence
FROM (SELECT DISTINCT disaster_type, topic FROM kw) k LEFT JOIN co USING (disaster_type, topic) GROUP BY ALL"""

LENGTH_HISTOGRAM_SQL = """
WITH v AS (SELECT length(tweet_text) AS v FROM labelled_posts WHERE tweet_text IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
x AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((v.v - b.lo) / ((b.hi - b.lo) / 1000.0)), 999) END::INT
               AS bin, b.lo, (b.hi - b.lo) / 1000.0 AS w FROM v JOIN b ON true)
SELECT bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper, count(*) AS n FROM x GROUP BY bin, lo, w"""

STRIP_ACCENTS_SQL = """
SELECT tweet_id, strip_accents(tweet_text) AS folded FROM labelled_posts WHERE tweet_text IS NOT NULL"""

# Train documents and their accent-folded terms (unigrams and bigrams) of the classifier vocabulary.
TRAIN_TERMS_CTE = r"""
tdocs AS (SELECT tweet_id, regexp_extract_all(lower(strip_accents(min(tweet_text))), '[\p{L}\p{N}_]{2,}') AS tok
          FROM labelled_posts WHERE split = 'train' AND tweet_text IS NOT NULL GROUP BY 1),
terms AS (SELECT tweet_id, unnest(list_concat(tok, [tok[i] || ' ' || tok[i + 1] FOR i IN range(1, len(tok))])) AS term
          FROM tdocs),
tf AS (SELECT tweet_id, term, count(*) AS tf FROM terms GROUP BY ALL),
n AS (SELECT count(*) AS n FROM tdocs),
stats AS (SELECT term, sum(tf) AS cf, count(*) AS df FROM tf GROUP BY 1),
vocab AS (SELECT term, (row_number() OVER (ORDER BY cf DESC, term) - 1)::INT AS term_index, cf, df FROM stats
          WHERE df <= 0.9 * (SELECT n FROM n) ORDER BY cf DESC, term LIMIT 10000)"""

VOCABULARY_TOP_TERMS_SQL = "WITH " + TRAIN_TERMS_CTE + "\nSELECT term, term_index, cf, df FROM vocab"

TFIDF_WEIGHTS_SQL = "WITH " + TRAIN_TERMS_CTE + """,
w AS (SELECT tf.tweet_id, tf.term, tf.tf, ln((1 + (SELECT n FROM n)) / (1 + vocab.df)) + 1 AS idf
      FROM tf JOIN vocab USING (term))
SELECT tweet_id, term, tf, idf, tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY tweet_id)) AS weight FROM w"""

LEMMATIZE_TOKENS_SQL = r"""
WITH p AS (SELECT row_number() OVER () AS rid, tweet_id, tweet_text FROM labelled_posts WHERE tweet_text IS NOT NULL),
pieces AS (SELECT rid, generate_subscripts(sp, 1) AS pos, unnest(sp) AS piece
           FROM (SELECT rid, regexp_split_to_array(tweet_text, '\s+') AS sp FROM p)),
tok AS (SELECT rid, pos, regexp_replace(piece, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS t FROM pieces),
m AS (SELECT tok.rid, tok.pos, tok.t, coalesce(a.lemma, b.lemma) AS lemma, coalesce(a.pos, b.pos) AS tag
      FROM tok LEFT JOIN lemmas a ON a.token = tok.t
      LEFT JOIN lemmas b ON b.token = lower(tok.t)
      WHERE tok.t <> ''),
kept AS (SELECT rid, list(coalesce(lemma, lower(t)) ORDER BY pos) AS lemmas FROM m
         WHERE lemma IS NULL OR tag IN ('NOUN', 'ADJ', 'VERB', 'ADV') GROUP BY 1)
SELECT p.tweet_id, coalesce(kept.lemmas, []::VARCHAR[]) AS lemmas FROM p LEFT JOIN kept USING (rid)"""
