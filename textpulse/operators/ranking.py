"""Dense ranks (global or per group) and running sums without single-task windows.

``row_number() over (order by ...)`` with no partition moves every row into one task, and
``row_number() over (partition by g ...)`` does the same for a hot group g. Here the rows are
range-partitioned on (group, order) instead, so a large group is spread over several tasks; each
task numbers its own rows per group, and the per-(task, group) row counts and sums give each
task its offsets. The result equals the single-task window. Only one small row per task and
group reaches the driver; the offsets go back to the tasks as a broadcast table of that size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textpulse.sources.tables import work_root


def group_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank",
               cum_of: str | None = None, cum_col: str = "cum") -> DataFrame:
    """Add a 1-based rank by ``order`` within each group (and optionally a running sum of ``cum_of``).

    ``order`` must be a total order within a group.
    """
    spark = df.sparkSession
    group = list(group)
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(n_parts, *keys).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *group).orderBy(*order)
    numbered = ranged.withColumn("_rn", F.row_number().over(w))
    if cum_of is not None:
        numbered = numbered.withColumn(
            "_cs", F.sum(cum_of).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Materialise once in the shared checkpoint folder so the counts and the numbering see the
    # same partition assignment.
    work_root(spark)
    numbered = numbered.checkpoint(eager=True)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs.append((F.sum(cum_of) if cum_of is not None else F.lit(0)).cast("double").alias("_s"))
    stats = numbered.groupBy("_pid", *group).agg(*aggs)
    wg = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_pid", *group,
                           F.coalesce(F.sum("_n").over(wg), F.lit(0)).alias("_off_n"),
                           F.coalesce(F.sum("_s").over(wg), F.lit(0.0)).alias("_off_s"))
    out = numbered.join(F.broadcast(offsets), ["_pid", *group], "left") if group else \
        numbered.join(F.broadcast(offsets), ["_pid"], "left")
    out = out.withColumn(rank_col, (F.col("_rn") + F.col("_off_n")).cast("long"))
    if cum_of is not None:
        out = out.withColumn(cum_col, F.col("_cs") + F.col("_off_s"))
    return out.drop("_pid", "_rn", "_cs", "_off_n", "_off_s")


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                cum_of: str | None = None, cum_col: str = "cum") -> DataFrame:
    """Add a 1-based rank by ``order`` over all rows (and optionally a running sum of ``cum_of``)."""
    return group_rank(df, [], order, rank_col, cum_of, cum_col)
