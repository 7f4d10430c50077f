"""Data-quality checks run at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every top-level column and the row count, in one pass over the table.

    Empty strings and empty arrays are not null. Result: (table_name, column_name, n_null, n_rows).
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null")) for i, c in enumerate(cols)
    ]))
    return wide.select(F.lit(table_name).alias("table_name"), pairs.alias("p"), "n_rows").select(
        "table_name", "p.column_name", "p.n_null", "n_rows")
