"""Fingerprints of documents by consistent weighted sampling.

A text's terms are its word shingles, weighted by their counts. At each position of the fingerprint,
every term has two gamma-distributed numbers r and c and a uniform number beta. They turn its weight w
into a level t = floor(ln(w) / r + beta) and a rank c * exp(-r * (t - beta + 1)), and the term of the
least rank is picked with its level. Two texts pick the same with a probability equal to their
generalised Jaccard similarity (sum of the smaller weights over sum of the larger), so the share of
positions that agree estimates it. The cost grows with the number of different terms, not with their weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.shingles import WordHashes, mix, shingles

POSITIONS = 128
SHINGLE_WORDS = 5
# Terms that draw for all positions together, which bounds the memory for long texts.
BLOCK = 1 << 10
# Buckets of ids per shuffle partition when documents are put beside the next one.
BUCKETS_PER_PARTITION = 4
_EMPTY = -1


_SEEDS = mix(np.arange(1, 2 * POSITIONS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, POSITIONS, 1)
_FLIPS, _FACTORS = _SEEDS[0], _SEEDS[1] | np.uint32(1)


def weighted_draws(drawn: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level and rank of terms with these weights, from one 32-bit number per position and term.

    A term of weight 1 has level 0 and an exponentially distributed rank. So that rank is drawn first,
    and c, r and beta follow from it: given the rank, c exceeds it by an exponential number, and given
    g = r * (1 - beta) = ln(c / rank), so does r exceed g. Both c and r are gamma-distributed that way.
    """
    more = mix(mix(drawn.astype(np.uint64) + np.uint64(1 << 32)))
    rank = exponential(drawn)
    c = rank + exponential(more >> np.uint64(32))
    g = np.log(c / rank)
    r = g + exponential(more & np.uint64(0xFFFFFFFF))
    level = np.floor(np.log(weights) / r + 1 - g / r)
    return level, rank * np.exp(-r * level)


def exponential(drawn: np.ndarray) -> np.ndarray:
    """Exponentially distributed numbers in the order of the 32-bit numbers they come from."""
    return -np.log1p(-(drawn + 0.5) / (1 << 32))


def sample(text: str | None, hashes: WordHashes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """What each position picks, as 16 bits; -1 everywhere for a text without words."""
    found, counts = np.unique(shingles(text, size, hashes), return_counts=True)
    if not len(found):
        return np.full(POSITIONS, _EMPTY)
    found = (mix(found) >> np.uint64(32)).astype(np.uint32)
    once, often, weights = found[counts == 1], found[counts > 1], counts[counts > 1]
    # Terms of weight 1 rank like the numbers they draw.
    least = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(once), BLOCK):
        drawn = once[start:start + BLOCK] ^ _FLIPS
        drawn *= _FACTORS
        np.minimum(least, drawn.min(1), out=least)
    picked, lowest, positions = least.astype(np.uint64), exponential(least), np.arange(POSITIONS)
    for start in range(0, len(often), BLOCK):
        drawn = often[start:start + BLOCK] ^ _FLIPS
        drawn *= _FACTORS
        level, rank = weighted_draws(drawn, weights[start:start + BLOCK])
        best = positions, rank.argmin(1)
        with_level = drawn[best].astype(np.uint64) + (level[best].astype(np.uint64) << np.uint64(32))
        picked = np.where(rank[best] < lowest, with_level, picked)
        lowest = np.minimum(lowest, rank[best])
    return (mix(mix(picked)) >> np.uint64(48)).astype(np.int64)


def as_text(picked: np.ndarray) -> str:
    """Four characters per position: hexadecimal digits, or dots for a text without words."""
    return "".join("...." if p == _EMPTY else f"{p:04x}" for p in picked.tolist())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of agreeing positions; 1 for two texts without words."""
    return float((a == b).mean())


def fingerprint_documents(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a column fingerprint. Null and blank texts have the fingerprint of no words."""
    @F.pandas_udf("string")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for text in texts:
            yield pd.Series([as_text(sample(t, hashes, size)) for t in text], dtype=object)

    return docs.withColumn("fingerprint", fingerprint("text"))


def beside_next(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each bucket of neighbouring ids is sorted in one partition and ends with the next bucket's first row.

    Adds bucket, guest (whether the row belongs to another bucket) and place (the id, or the
    largest number without one). The text moves once. The driver sees one id per bucket.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    n = partitions * BUCKETS_PER_PARTITION
    cuts = np.unique(np.array(docs.approxQuantile("place", [k / n for k in range(1, n)], 0.2 / n), dtype=np.float64))

    @F.pandas_udf("int")
    def bucket_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(np.float64), "right").astype(np.int32))

    docs = docs.withColumn("bucket", bucket_of("place"))
    firsts = sorted((r["bucket"], r["place"]) for r in docs.groupBy("bucket").agg(F.min("place").alias("place")).collect())
    before = {place: firsts[k - 1][0] for k, (_, place) in enumerate(firsts)}
    hosts = spark.createDataFrame(list(before.items()), "place long, host int")
    own = F.struct(F.col("bucket"), F.lit(False).alias("guest"))
    also = F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest"))
    return (docs.join(F.broadcast(hosts), "place", "left")
            .withColumn("at", F.explode(F.when(F.col("host").isNull(), F.array(own)).otherwise(F.array(own, also))))
            .drop("bucket", "host").select("*", "at.*").drop("at")
            .repartition(partitions, "bucket").sortWithinPartitions("bucket", "guest", "place", F.xxhash64("text")))


def compare_with_edits(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter comes from the start of the next document.

    The next document is the one with the next larger doc_id (equal ids follow a hash of their
    text, rows without id come last), and after the last one the first. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, last = WordHashes(), None
        for batch in batches:
            rows = []
            for bucket, guest, doc_id, text in zip(batch["bucket"], batch["guest"], batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                own = None
                if last is not None and last[0] == bucket:
                    _, last_id, before, picked = last
                    own = sample(text, hashes, size)
                    cut = len(before) // 4
                    edited = before[:len(before) - cut] + text[:cut]
                    changed = sample(edited, hashes, size)
                    rows.append((last_id, len(before), hashlib.sha256(edited.encode("utf-8")).hexdigest(), as_text(picked),
                                 as_text(changed), likeness(picked, changed), likeness(picked, own)))
                last = None if guest else (bucket, doc_id, text, sample(text, hashes, size) if own is None else own)
            yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                              "near_edited", "near_next"]).astype({"doc_id": "Int64"})

    return beside_next(docs.select("doc_id", "text")).select("bucket", "guest", "doc_id", "text").mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
