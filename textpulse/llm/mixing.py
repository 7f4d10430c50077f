"""Mix sources to target weights by repeating or thinning their documents.

The tokens of each source are summed, each source gets a target, and target over size is its
repetition rate. Every document is taken floor(rate) times, and once more with the probability left
over, decided by a hash of its id. So a rerun takes the same documents.

Independent draws would miss the targets of small sources, above all where a few documents hold most
of the words. So the draws of a source are balanced: documents of similar size share a cut through
their hashes, set where their words add up to what the source still owes. Long documents come first,
and shorter ones make up for what those take too much or too little.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.operators.ranking import global_rank
from textpulse.sources.tables import new_output_dir, write_parquet

# Weights of the sources in code-point order, repeating; share of all words the mix takes; most repeats of a source.
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
# Slices of the hashes between which a cut can lie.
SLICES = 1024


def n_words(text: Column) -> Column:
    """Number of words (runs of other characters than ASCII white space), 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) for a table with source and size.

    Targets follow the weights and sum to ``share`` of all sizes. No target passes ``most`` times
    its source's size; what lies above is dealt again by weight. The sources stay a distributed
    table: each step brings two sums to the driver.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = global_rank(sources, [F.col("source").asc_nulls_last()]).select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))
    sources = write_parquet(sources, new_output_dir(sized.sparkSession, "sources"))
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, capped = 0.0, -1
    while True:  # the capped sources only grow in number
        over = F.col("cap") <= F.col("weight") * level
        n, full, left = sources.agg(F.count_if(over), F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight")))).first()
        if n == capped or not left:
            break
        level, capped = (wanted - (full or 0)) / left, n
    return sources.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def balanced_cuts(source: str | None, cells: pd.DataFrame, share: float) -> list[int]:
    """For each number of binary digits of a size, the slice below which documents are taken once more.

    ``cells``: words (``size``) per ``digits`` and ``slice``. Their taken words come to ``share`` of all
    words, up to one document. A draw decides about the document at a cut, so that its chance is ``share``,
    unless the shorter documents could make up for only one of the two choices.
    """
    cuts, owed, shorter = [0] * 64, 0.0, float(cells["size"].sum())
    for digits, part in sorted(cells.groupby("digits"), key=lambda g: -g[0]):
        words = np.zeros(SLICES + 1)
        words[part["slice"].to_numpy() + 1] = part["size"]
        words = np.cumsum(words)
        owed += share * words[-1]
        shorter -= words[-1]
        if owed >= words[-1]:
            cut = SLICES
        elif owed <= 0:
            cut = 0
        else:
            cut = int(np.searchsorted(words, owed, "right")) - 1
            below, above = owed - words[cut], words[cut + 1] - owed
            can_add, can_leave = below <= (1 - share) * shorter, above <= share * shorter
            draw = zlib.crc32(f"{digits}:{source}".encode()) / (1 << 32)
            cut += can_leave if can_add != can_leave else draw < below / (below + above)
        cuts[digits] = int(cut)
        owed -= words[cut]
    return cuts


def _source_plans(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target, cuts) from a table with source, size, digits and slice.

    A source has at most SLICES cells for each number of digits, however many documents it holds.
    """
    cells = sized.groupBy("source", "digits", "slice").agg(F.sum("size").alias("size"))
    cells = write_parquet(cells, new_output_dir(sized.sparkSession, "source-cells"))
    targets = source_targets(cells, weights, share, most).withColumnRenamed("source", "named")

    def plan(cells: pd.DataFrame) -> pd.DataFrame:
        first = cells.iloc[0]
        rate = first["target"] / first["source_size"] if first["source_size"] else 0.0
        return pd.DataFrame({"source": [first["source"]], "source_size": [first["source_size"]], "target": [first["target"]],
                             "cuts": [balanced_cuts(first["source"], cells, rate - np.floor(rate))]})

    return cells.join(targets, cells["source"].eqNullSafe(targets["named"])).drop("named").groupBy("source").applyInPandas(
        plan, "source string, source_size long, target double, cuts array<int>")


def _planned(docs: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(row, size, source_size, target, copies), where ``row`` holds the columns of ``docs``."""
    # Rows without an id draw by their text.
    draw = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit("mix"))
    sized = docs.select(F.struct("*").alias("row"), F.col("source").cast("string").alias("source"), n_words(F.col("text")).alias("size"),
                        F.pmod(draw, F.lit(SLICES)).cast("int").alias("slice")).withColumn("digits", F.length(F.bin("size")))
    plans = _source_plans(sized.drop("row"), weights, share, most).withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    copies = F.floor(rate) + (F.col("slice") < F.get("cuts", F.col("digits"))).cast("int")
    return sized.join(plans, sized["source"].eqNullSafe(plans["named"]), "left").select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def copies_per_document(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                        most: float = MOST_REPEATS) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix takes the document).

    A null source is a source of its own, behind all others. Blank and null texts have size 0.
    Repeated ids share one decision. Columns of these names are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    return _planned(docs, weights, share, most).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs`` as they were."""
    return _planned(docs, weights, share, most).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def source_mix(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return copies_per_document(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
