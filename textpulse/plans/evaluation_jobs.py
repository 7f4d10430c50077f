"""Evaluation jobs: agreement of model labels with human labels, splits, folds and floors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.operators import metrics as mt
from textpulse.functions.keys import md5_unit_share
from textpulse.operators import sampling as smp
from textpulse.sources import corpus
from textpulse.sources.labels import truth_prediction_pairs
from textpulse.sources.posts import canonical_posts
from textpulse.sources.tables import read_table

MODELS = ["model_v1", "model_v2"]


def _pairs(spark: SparkSession, data_dir: str, models: list[str]) -> DataFrame:
    return truth_prediction_pairs(read_table(spark, data_dir, "post_labels"), models)


def label_agreement_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro, micro and per-class F1 and accuracy of each model labeller against human labels."""
    pairs = _pairs(spark, data_dir, MODELS)
    summary = mt.summary_scores(pairs, ["labeller"])
    per = mt.per_class_scores(pairs, ["labeller"]).join(summary.select("labeller", "n_pairs"), "labeller")
    rows = summary.select("labeller", F.explode(F.array(
        F.struct(F.lit("f1_macro").alias("metric"), F.col("f1_macro").alias("value")),
        F.struct(F.lit("f1_micro").alias("metric"), F.col("f1_micro").alias("value")),
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
    )).alias("m"), "n_pairs").select("labeller", "m.metric", "m.value", "n_pairs")
    per_rows = per.select("labeller", F.concat(F.lit("f1:"), F.col("label")).alias("metric"),
                          F.col("f1").alias("value"), "n_pairs")
    return rows.unionByName(per_rows)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 × 10 confusion matrix of the current model labels against human labels."""
    return mt.confusion(_pairs(spark, data_dir, ["model_v2"]))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of model confidence per predicted class."""
    return mt.precision_recall_points(_pairs(spark, data_dir, ["model_v2"]))


def per_slice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 and accuracy of each model labeller per disaster-kind slice."""
    pairs = _pairs(spark, data_dir, MODELS)
    kinds = canonical_posts(read_table(spark, data_dir, "raw_posts"), ["search_kind"]).select(
        "post_id", F.col("search_kind").alias("slice"))
    scores = mt.summary_scores(pairs.join(kinds, "post_id"), ["labeller", "slice"])
    return scores.select("labeller", "slice", "n_pairs", "f1_macro", "accuracy")


def dummy_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 and accuracy on the test split of always predicting the most frequent train class."""
    usable = corpus.usable_rows(read_table(spark, data_dir, "labelled_posts"))
    majority = usable.filter(F.col("split") == "train").groupBy("class_label").agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "class_label").first()
    label = majority["class_label"] if majority else None
    test = usable.filter(F.col("split") == "test").select(F.col("class_label").alias("true_label"),
                                                           F.lit(label).alias("predicted_label"))
    s = mt.summary_scores(test)
    return s.select(F.lit(label).alias("majority_class"), F.col("n_pairs").alias("n_test"), "accuracy", "f1_macro")


def uniform_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor score of a reproducible uniform guess: each test row gets the train class at position
    (first 8 hex digits of md5('42:' || tweet_id)) mod (number of train classes), classes sorted.

    Scored like the majority floor (usable test rows, repeats count). Columns: n_classes, n_test,
    accuracy, f1_macro.
    """
    usable = corpus.usable_rows(read_table(spark, data_dir, "labelled_posts"))
    classes = sorted(r[0] for r in usable.filter(F.col("split") == "train").select("class_label").distinct().collect())
    if not classes:
        return spark.createDataFrame([], "n_classes int, n_test bigint, accuracy double, f1_macro double")
    pick = F.element_at(F.array(*[F.lit(c) for c in classes]),
                        (F.pmod(md5_unit_share(smp.SEED, "tweet_id"), F.lit(len(classes))) + 1).cast("int"))
    test = usable.filter(F.col("split") == "test").select(F.col("class_label").alias("true_label"),
                                                           pick.alias("predicted_label"))
    s = mt.summary_scores(test)
    return s.select(F.lit(len(classes)).alias("n_classes"), F.col("n_pairs").alias("n_test"), "accuracy", "f1_macro")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.labelled_documents(read_table(spark, data_dir, "labelled_posts"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split by a hash of the id."""
    return smp.hash_split(_docs(spark, data_dir), 0.8).select("tweet_id", "class_label", "part")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced, reproducible 10-fold assignment per class."""
    return smp.stratified_folds(_docs(spark, data_dir), 10)


def downsample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class cut to the smallest class size, reproducibly."""
    return smp.downsample(_docs(spark, data_dir))


# Reference SQL (DuckDB) of some of the jobs above, used by the tests.
_DOCS = """
docs AS (SELECT tweet_id, min(class_label) AS class_label FROM labelled_posts
         WHERE tweet_text IS NOT NULL AND length(trim(tweet_text, E' \\t\\n\\r')) > 0 AND class_label IS NOT NULL
         GROUP BY 1)"""

TRAIN_TEST_SPLIT_SQL = "WITH " + _DOCS + """
SELECT tweet_id, class_label,
       CASE WHEN ('0x' || substr(md5('42:' || tweet_id::VARCHAR), 1, 8))::UBIGINT < 0.8 * 4294967296
            THEN 'train' ELSE 'test' END AS part
FROM docs"""

STRATIFIED_FOLDS_SQL = "WITH " + _DOCS + """
SELECT tweet_id, class_label,
       ((row_number() OVER (PARTITION BY class_label ORDER BY md5('42:' || tweet_id::VARCHAR), tweet_id) - 1) % 10)::INT
         AS fold
FROM docs"""

CONFUSION_MATRIX_SQL = """
WITH h AS (SELECT post_id, arg_min(class_label, (-epoch_us(labelled_at), class_label)) AS true_label
           FROM post_labels WHERE labeller = 'human' GROUP BY 1),
m AS (SELECT post_id, arg_min(class_label, (-epoch_us(labelled_at), class_label)) AS predicted_label
      FROM post_labels WHERE labeller = 'model_v2' GROUP BY 1),
p AS (SELECT true_label, predicted_label FROM h JOIN m USING (post_id)),
c AS (SELECT unnest(['caution_and_advice', 'displaced_people_and_evacuations',
                     'infrastructure_and_utility_damage', 'injured_or_dead_people', 'missing_or_found_people',
                     'not_humanitarian', 'other_relevant_information', 'requests_or_urgent_needs',
                     'rescue_volunteering_or_donation_effort', 'sympathy_and_support']) AS class_label),
g AS (SELECT a.class_label AS true_label, b.class_label AS predicted_label FROM c a, c b),
n AS (SELECT true_label, predicted_label, count(*) AS n FROM p GROUP BY ALL)
SELECT g.true_label, g.predicted_label, coalesce(n.n, 0) AS n,
       coalesce(n.n, 0) / greatest((SELECT count(*) FROM p), 1) AS share
FROM g LEFT JOIN n USING (true_label, predicted_label)"""

DUMMY_BASELINE_SQL = """
WITH u AS (SELECT * FROM labelled_posts
           WHERE tweet_text IS NOT NULL AND length(trim(tweet_text, E' \\t\\n\\r')) > 0 AND class_label IS NOT NULL),
maj AS (SELECT class_label FROM u WHERE split = 'train' GROUP BY 1 ORDER BY count(*) DESC, class_label LIMIT 1),
t AS (SELECT class_label AS true_label, (SELECT class_label FROM maj) AS predicted_label FROM u WHERE split = 'test'),
per AS (SELECT label, sum(tp) AS tp, sum(n_true) AS n_true, sum(n_pred) AS n_pred FROM (
          SELECT true_label AS label, (true_label = predicted_label)::INT AS tp, 1 AS n_true, 0 AS n_pred FROM t
          UNION ALL SELECT predicted_label, 0, 0, 1 FROM t
          UNION ALL SELECT class_label, 0, 0, 0 FROM maj) GROUP BY label)
SELECT (SELECT class_label FROM maj) AS majority_class, (SELECT count(*) FROM t) AS n_test,
       (SELECT avg(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END) FROM t) AS accuracy,
       avg(CASE WHEN n_true + n_pred > 0 THEN 2.0 * tp / (n_true + n_pred) ELSE 0.0 END) AS f1_macro
FROM per"""

DOWNSAMPLE_CLASSES_SQL = "WITH " + _DOCS + """,
r AS (SELECT tweet_id, class_label,
             row_number() OVER (PARTITION BY class_label ORDER BY md5('42:' || tweet_id::VARCHAR), tweet_id) AS pos
      FROM docs),
m AS (SELECT min(n) AS m FROM (SELECT class_label, count(*) AS n FROM docs GROUP BY 1))
SELECT tweet_id, class_label FROM r WHERE pos <= (SELECT m FROM m)"""

_PAIRS = """
latest AS (
  SELECT labeller, post_id, arg_min(class_label, (-epoch_us(labelled_at), class_label)) AS class_label
  FROM post_labels GROUP BY ALL),
pairs AS (
  SELECT m.labeller, m.post_id, h.class_label AS true_label, m.class_label AS predicted_label
  FROM latest m JOIN latest h ON h.post_id = m.post_id AND h.labeller = 'human'
  WHERE m.labeller IN ('model_v1', 'model_v2'))"""

_PER_CLASS = """
per AS (
  SELECT {g}, label, sum(tp) AS tp, sum(n_true) AS n_true, sum(n_pred) AS n_pred FROM (
    SELECT {g}, true_label AS label, (true_label = predicted_label)::INT AS tp, 1 AS n_true, 0 AS n_pred FROM p
    UNION ALL SELECT {g}, predicted_label, 0, 0, 1 FROM p) GROUP BY ALL),
f AS (SELECT *, CASE WHEN n_true + n_pred > 0 THEN 2.0 * tp / (n_true + n_pred) ELSE 0.0 END AS f1 FROM per),
s AS (SELECT {g}, avg(f1) AS f1_macro, sum(tp) / sum(n_true) AS accuracy, sum(n_true) AS n_pairs FROM f GROUP BY ALL)"""

LABEL_AGREEMENT_F1_SQL = "WITH " + _PAIRS + ", p AS (SELECT * FROM pairs)," + _PER_CLASS.format(g="labeller") + """
SELECT labeller, 'f1_macro' AS metric, f1_macro AS value, n_pairs FROM s
UNION ALL SELECT labeller, 'f1_micro', accuracy, n_pairs FROM s
UNION ALL SELECT labeller, 'accuracy', accuracy, n_pairs FROM s
UNION ALL SELECT f.labeller, 'f1:' || f.label, f.f1, s.n_pairs FROM f JOIN s USING (labeller)"""

PER_SLICE_SCORES_SQL = "WITH " + _PAIRS + """,
canon AS (SELECT post_id, arg_min(search_kind, (fetched_at, search_kind)) AS slice FROM raw_posts GROUP BY 1),
p AS (SELECT pairs.*, canon.slice FROM pairs JOIN canon USING (post_id)),""" + _PER_CLASS.format(g="labeller, slice") + """
SELECT labeller, slice, n_pairs, f1_macro, accuracy FROM s"""

PR_CURVE_SQL = """
WITH latest AS (
  SELECT labeller, post_id, arg_min(class_label, (-epoch_us(labelled_at), class_label)) AS class_label,
         arg_min(confidence, (-epoch_us(labelled_at), class_label)) AS confidence
  FROM post_labels WHERE labeller IN ('human', 'model_v2') GROUP BY ALL),
p AS (SELECT h.class_label AS true_label, m.class_label AS predicted_label, m.confidence
      FROM latest m JOIN latest h ON h.post_id = m.post_id AND h.labeller = 'human'
      WHERE m.labeller = 'model_v2' AND m.confidence IS NOT NULL),
pos AS (SELECT true_label AS class_label, count(*) AS pos FROM p GROUP BY 1),
pts AS (SELECT predicted_label AS class_label, confidence AS threshold,
              count(*) FILTER (WHERE true_label = predicted_label) AS tp_at,
              count(*) FILTER (WHERE true_label <> predicted_label) AS fp_at
       FROM p GROUP BY ALL),
cum AS (SELECT class_label, threshold,
               sum(tp_at) OVER (PARTITION BY class_label ORDER BY threshold DESC) AS tp,
               sum(fp_at) OVER (PARTITION BY class_label ORDER BY threshold DESC) AS fp FROM pts)
SELECT cum.class_label, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN pos.pos > 0 THEN tp / pos.pos END AS recall
FROM cum LEFT JOIN pos USING (class_label)"""

UNIFORM_BASELINE_SQL = """
WITH u AS (SELECT * FROM labelled_posts
           WHERE tweet_text IS NOT NULL AND length(trim(tweet_text, E' \\t\\n\\r')) > 0 AND class_label IS NOT NULL),
cl AS (SELECT list(DISTINCT class_label ORDER BY class_label) AS c FROM u WHERE split = 'train'),
t AS (SELECT u.class_label AS true_label,
             cl.c[(('0x' || substr(md5('42:' || u.tweet_id::VARCHAR), 1, 8))::UBIGINT % len(cl.c))::INT + 1]
               AS predicted_label
      FROM u JOIN cl ON true WHERE u.split = 'test'),
per AS (SELECT label, sum(tp) AS tp, sum(n_true) AS n_true, sum(n_pred) AS n_pred FROM (
          SELECT true_label AS label, (true_label = predicted_label)::INT AS tp, 1 AS n_true, 0 AS n_pred FROM t
          UNION ALL SELECT predicted_label, 0, 0, 1 FROM t) GROUP BY label)
SELECT (SELECT len(c) FROM cl)::INT AS n_classes, (SELECT count(*) FROM t) AS n_test,
       (SELECT avg(CASE WHEN true_label = predicted_label THEN 1.0 ELSE 0.0 END) FROM t) AS accuracy,
       avg(CASE WHEN n_true + n_pred > 0 THEN 2.0 * tp / (n_true + n_pred) ELSE 0.0 END) AS f1_macro
FROM per"""
