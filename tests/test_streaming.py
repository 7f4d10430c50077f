"""Streaming upsert and intensity: stop/restart, repeats and out-of-order batches give the batch result."""

import os
import tempfile

from pyspark.sql import functions as F
from textpulse.sources.labels import current_labels as batch_current_labels
from textpulse.streaming import intensity, labels

LABEL_SCHEMA = "post_id bigint, class_label string, confidence double, labeller string, labelled_at timestamp"


def _label_rows(spark):
    # made-up label rows: relabels, an older row arriving later, exact re-deliveries, a null confidence
    rows = [
        (1, "sympathy_and_support", 0.7, "model_v1", "2026-03-01 10:00:00"),
        (1, "caution_and_advice", None, "human", "2026-03-02 10:00:00"),
        (2, "not_humanitarian", 0.9, "model_v2", "2026-03-01 09:00:00"),
        (2, "not_humanitarian", 0.9, "model_v2", "2026-03-01 09:00:00"),
        (3, "requests_or_urgent_needs", 0.5, "model_v2", "2026-03-03 00:00:00"),
        (3, "injured_or_dead_people", 0.6, "model_v1", "2026-03-03 00:00:00"),
        (1, "other_relevant_information", 0.8, "model_v2", "2026-02-28 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "post_id bigint, class_label string, confidence double, labeller string, t string")
    return df.select("post_id", "class_label", "confidence", "labeller", F.to_timestamp("t").alias("labelled_at"))


def _run_in_deliveries(spark, rows, start, deliveries):
    run = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(run, "source")
    for part in deliveries:
        rows.filter(part).write.mode("append").parquet(source)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(source)
        start(stream, os.path.join(run, "changes"), os.path.join(run, "checkpoint")).awaitTermination()
    return os.path.join(run, "changes")


def test_label_stream_equals_batch_upsert_across_restarts(spark):
    rows = _label_rows(spark)
    deliveries = [F.col("post_id") == 1, F.col("post_id") != 1, F.lit(True)]  # the last one re-delivers all
    table = _run_in_deliveries(spark, rows, labels.start, deliveries)
    got = sorted(tuple(r) for r in labels.current_labels(spark, table).collect())
    want = sorted(tuple(r) for r in batch_current_labels(rows).select(
        "post_id", "class_label", "confidence", "labeller", "labelled_at").collect())
    assert got == want
    assert dict((r[0], r[1]) for r in got)[1] == "caution_and_advice"
    assert dict((r[0], r[3]) for r in got)[3] == "model_v1"


def test_intensity_stream_counts_each_post_once(spark):
    # made-up fetches: post 10 fetched twice (later fetch of another kind), post 11 created days earlier,
    # post 12 without creation time
    rows = [
        (10, "2026-03-05 09:00:00", "flood", "2026-03-05 10:00:00"),
        (10, "2026-03-05 09:00:00", "fire", "2026-03-05 12:00:00"),
        (11, "2026-03-01 01:00:00", "fire", "2026-03-05 12:00:00"),
        (12, None, "fire", "2026-03-05 12:00:00"),
        (13, "2026-03-05 16:00:00", "flood", "2026-03-05 18:00:00"),
    ]
    df = spark.createDataFrame(rows, "post_id bigint, c string, search_kind string, f string").select(
        "post_id", F.to_timestamp("c").alias("created_at"), "search_kind", F.to_timestamp("f").alias("fetched_at"))
    later_first = [F.col("fetched_at") >= F.lit("2026-03-05 12:00:00").cast("timestamp"),
                   F.col("fetched_at") < F.lit("2026-03-05 12:00:00").cast("timestamp")]
    table = _run_in_deliveries(spark, df, intensity.start, later_first)
    got = sorted((str(r[0]), r[1], r[2]) for r in intensity.bucket_counts(spark, table).collect())
    assert got == [("2026-03-01 00:00:00", "fire", 1), ("2026-03-05 08:00:00", "flood", 1),
                   ("2026-03-05 16:00:00", "flood", 1)]
