"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest node among its neighbours, once over all neighbours
and once over the smaller ones. The number of rounds grows with the logarithm of the longest path.
A node with many links costs one joined row per link, never a list of its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.sources.tables import new_output_dir, write_parquet


def _star(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link neighbours to the smallest node of their neighbourhood instead of to the node itself.

    ``edges`` holds (a, b) with a > b. With ``all_neighbours`` the larger neighbours move, else the smaller ones.
    """
    if all_neighbours:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        moved = both.join(least, "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    ``links`` holds pairs (a, b) in either order; repeated pairs, self-links and nulls are harmless.
    """
    spark = links.sparkSession
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    folder, last, step = new_output_dir(spark, "components"), None, 0
    edges = write_parquet(edges, f"{folder}/0")
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.hash("a", "b"))).first()
        if state[0] == 0 or state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        last, step = state, step + 1
        edges = write_parquet(_star(_star(edges, True), False), f"{folder}/{step}")
