"""Remove passages that an earlier document already holds, found with an FM-index per shard.

A window is a run of ``size`` words of one document. It is a repeat if its words also occur in a document
with a smaller doc_id.

1. Each document is cut into passages: runs of windows that have the same anchor, the least hash among the
   short word runs inside a window. Equal windows have equal anchors, wherever they stand.
2. Equal passages fall together. All but the one of the smallest doc_id are repeats as a whole.
3. Different passages with the same anchor go to the anchor's shard. Its FM-index holds their words, and
   backward search of each passage gives the windows that stand in an earlier document.
4. An anchor with too many different passages for one shard is spread by whole windows: each is compared
   with the smallest doc_id of equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textpulse.llm.fm_index import PassageIndex
from textpulse.llm.shingles import WordHashes, mix
from textpulse.sources.tables import new_output_dir, write_parquet

# Words of an anchor, and most windows of a passage.
ANCHOR_WORDS = 8
PASSAGE_WINDOWS = 64
# Words of a shard on average, and most different passages of one anchor in it.
SHARD_WORDS = 400_000
ANCHOR_PASSAGES = 4000
# Ways into which the copies of one passage are dealt.
SALTS = 8

_ROW, _PASSAGE = ["doc_id", "text_hash"], ["anchor", "content", "windows"]


def word_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """One hash per word; words are runs of characters other than ASCII white space."""
    words = (text or "").encode("utf-8").split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def _running(values: np.ndarray, span: int, join) -> np.ndarray:
    """``join`` over every run of ``span`` values; overlaps inside a run must do no harm."""
    width = 1
    while 2 * width <= span:
        values, width = join(values[:-width], values[width:]), 2 * width
    return join(values[:len(values) - (span - width)], values[span - width:]) if width < span else values


def passages(each: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of the passages of a document with these word hashes."""
    if len(each) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = min(ANCHOR_WORDS, size)
    runs = _running(each, short, lambda a, b: mix(mix(a) + b))
    anchors = _running(runs, size - short + 1, np.minimum)
    change = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    lengths = np.diff(np.append(change, len(anchors)))
    pieces = -(-lengths // PASSAGE_WINDOWS)
    starts = np.repeat(change, pieces) + PASSAGE_WINDOWS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return starts, np.diff(np.append(starts, len(anchors))), anchors[starts]


def _cut(docs: DataFrame, size: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found, contents = [], []
            for text in batch["text"]:
                each = word_hashes(text, hashes)
                found.append(passages(each, size))
                contents += [xxhash.xxh3_64_intdigest(each[a:a + n + size - 1]) for a, n in zip(*found[-1][:2], strict=True)]
            starts, windows, anchors = (np.concatenate(x) for x in zip(*found, strict=True))
            rows = batch[_ROW].loc[batch.index.repeat([len(f[0]) for f in found])].reset_index(drop=True)
            yield rows.assign(start=starts, windows=windows, anchor=anchors.view(np.int64), content=np.array(contents, np.uint64).view(np.int64))

    return docs.where("doc_id is not null").mapInPandas(
        cut, "doc_id long, text_hash long, start int, windows int, anchor long, content long")


def _salted(rows: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to what is known of its keys; rows of equal keys are dealt into several groups."""
    salts = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(salts, [*keys, "salt"])


def _words_of(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The words of the wanted passages; those without a shard come as single windows with a hash instead."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text, places in batch[["doc_id", "text", "places"]].itertuples(index=False):
                words = text.encode("utf-8").split()
                for p in places:
                    own, passage = (doc_id, *(p[k] for k in _PASSAGE)), words[p["start"]:p["start"] + p["windows"] + size - 1]
                    if p["shard"] is not None:
                        rows.append((*own, p["shard"], b" ".join(passage), 0, None))
                        continue
                    each = np.fromiter(map(hashes.__getitem__, passage), np.uint64, len(passage))
                    rows += [(*own, None, None, k, xxhash.xxh3_64_intdigest(each[k:k + size]) - (1 << 63)) for k in range(p["windows"])]
            yield pd.DataFrame(rows, columns=["doc_id", *_PASSAGE, "shard", "words", "skip", "window"], dtype=object)

    places = wanted.groupBy(*_ROW).agg(F.collect_list(F.struct("start", "shard", *_PASSAGE)).alias("places"))
    return docs.join(places, _ROW).mapInPandas(
        read, "doc_id long, anchor long, content long, windows int, shard long, words binary, skip int, window long")


def _search(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    """Runs of repeated windows inside the passages of one shard."""
    words = b" ".join(rows["words"]).split()
    _, numbers = np.unique(np.fromiter(map(WordHashes().__getitem__, words), np.uint64, len(words)), return_inverse=True)
    lengths = rows["windows"].to_numpy(np.int64) + size - 1
    first = np.cumsum(lengths + 1) - lengths - 1
    index = PassageIndex(np.insert(numbers + 1, np.cumsum(lengths), 0), np.repeat(rows["doc_id"].to_numpy(), lengths + 1))
    repeated = index.repeated_windows(first, first + lengths - size, size)
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).reshape(-1, 2)
    row = np.searchsorted(first, edges[:, 0], "right") - 1
    return rows[_PASSAGE].iloc[row].assign(skip=edges[:, 0] - first[row], n=edges[:, 1] - edges[:, 0])


def repeated_windows(docs: DataFrame, size: int, folder: str) -> DataFrame:
    """(doc_id, text_hash, start, n): runs of windows that an earlier document holds. ``docs`` has doc_id, text_hash, text."""
    cut = write_parquet(_cut(docs, size), f"{folder}/passages")
    different = write_parquet(cut.groupBy(*_PASSAGE).agg(
        F.min(F.struct(*_ROW, "start")).alias("first"), F.max("doc_id").alias("last")), f"{folder}/different")
    shared = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("first.doc_id").alias("low"), F.max("last").alias(
        "high")).where("different > 1 and low < high").select("anchor", "different")
    wanted = write_parquet(different.join(shared, "anchor").select(*_PASSAGE, "different", "first.*"), f"{folder}/wanted")
    words = wanted.agg(F.sum(F.col("windows") + size - 1)).first()[0] or 0
    shard = F.when(F.col("different") <= ANCHOR_PASSAGES, F.pmod(F.xxhash64("anchor"), F.lit(1 + words // SHARD_WORDS)))
    moved = write_parquet(_words_of(docs, wanted.withColumn("shard", shard), size), f"{folder}/words")

    found = moved.where("shard is not null").groupBy("shard").applyInPandas(
        lambda rows: _search(rows, size), "anchor long, content long, windows int, skip int, n int")
    single = moved.where("shard is null")
    least = single.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last")
    single = _salted(single, least, ["window"]).where("doc_id > least").select(*_PASSAGE, "skip", F.lit(1).alias("n"))
    runs = found.unionByName(single).groupBy(*_PASSAGE).agg(F.collect_list(F.struct("skip", "n")).alias("runs"))

    known = different.join(runs, _PASSAGE, "left").select(*_PASSAGE, F.col("first.doc_id").alias("least"), "last", "runs").where(
        "least < last or runs is not null")
    whole = F.array(F.struct(F.lit(0).alias("skip"), F.col("windows").alias("n")))
    return _salted(cut, known, _PASSAGE).select(*_ROW, "start", F.explode(F.when(F.col("doc_id") > F.col("least"), whole).otherwise(
        F.col("runs"))).alias("run")).select(*_ROW, (F.col("start") + F.col("run.skip")).alias("start"), "run.n")


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Each document without the words that earlier documents already hold: doc_id, n_words, n_removed, kept.

    ``docs`` has doc_id and text; other columns are ignored. A word goes if it lies in a run of ``size`` words
    that also occurs in a document with a smaller doc_id. All runs are judged on the input, so what stays is not
    judged again. ``kept`` joins the other words with single spaces. Null texts have no words. Rows without
    doc_id stay whole and remove nothing. Rows of the same doc_id don't remove each other's words, and repeated
    rows come back repeated. Equal words and passages are recognised by 64-bit hashes.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    folder = new_output_dir(docs.sparkSession, "repeats")
    runs = repeated_windows(docs, size, folder).groupBy(*_ROW).agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, repeated in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                words = (text or "").encode("utf-8").split()
                stays = np.ones(len(words), bool)
                for run in repeated if repeated is not None else ():
                    stays[run["start"]:run["start"] + run["n"] + size - 1] = False
                kept = [words[i] for i in np.flatnonzero(stays)]
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"], dtype=object)

    return docs.join(runs, _ROW, "left").mapInPandas(keep, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark, data_dir: str) -> DataFrame:
    """All documents without passages of 50 or more words that earlier ones hold: counts and a digest of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
