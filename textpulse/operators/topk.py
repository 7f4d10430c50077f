"""Top-k rows per group without putting a whole group into one task.

A plain ``row_number() over (partition by group order by ...)`` sorts every group in a single
task; a hot group (say a third of all rows) then becomes one huge task. ``top_k_per_group`` first
keeps the k best rows of each (group, salt) slice, where the salt spreads a group over many
tasks, and only then ranks the at most ``k * salts`` survivors of each group. The result is
exactly the same as the single-step ranking (the k best of a group are among the k best of their
slices), and no row is dropped before it has lost to k better rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 64


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_by: Sequence[str] | None = None,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    ``salt_by`` names columns that spread a group's rows (defaults to all columns); rows equal in
    them land in the same slice, which keeps the pre-selection exact.
    """
    group = list(group)
    spread = list(salt_by) if salt_by else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k (a TakeOrdered plan: each task keeps its k best, the driver merges k*tasks)."""
    return (
        df.orderBy(*order).limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )
