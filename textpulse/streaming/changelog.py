"""Restartable streaming aggregations kept as an append-only change log.

A streaming ``groupBy(key).agg(...)`` in *update* mode keeps one state row per key in Spark's
state store (checkpointed with the query's progress) and emits, per micro-batch, only the keys
whose state changed. :func:`start_changelog` appends those rows, tagged with the batch id, to a
Parquet table. The current value of a key is its row of the highest batch id, which
:func:`current_rows` reads back as a batch DataFrame.

Why this survives stops, restarts and lost executors:

* the state store and the source offsets are committed with each batch in the checkpoint folder,
  so a restart resumes after the last committed batch and never folds a row in twice;
* a batch that was running when the query stopped is re-executed with the same id and the same
  input, so it emits the same rows; they are *appended* again (nothing is deleted), and the
  duplicate rows are identical, so reading "highest batch id per key" gives the same answer;
* the aggregate is a min over a total order of the rows, so repeated delivery of an input row and
  any arrival order give the same state.

For very many keys, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on local disk of the
executors and snapshots it into the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_changelog(state: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                    query_name: str | None = None) -> StreamingQuery:
    """Start the streaming aggregation ``state`` (update mode), appending each batch's changed rows
    with a ``batch_id`` column to the Parquet table at ``table_dir``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table_dir)

    writer = (state.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rows(spark: SparkSession, table_dir: str, key: str, value: str) -> DataFrame:
    """(key, value) of the highest batch id per key in the change log."""
    log = spark.read.parquet(table_dir)
    latest = log.groupBy(key).agg(F.max_by(F.col(value), F.col("batch_id")).alias(value))
    return latest


def first_by(order: list[Column], payload: list[Column]) -> Column:
    """Min over a struct of the ordering columns followed by the payload: a total, repeat-safe pick."""
    return F.min(F.struct(*order, *payload))
