"""Pack tokenised documents into sequences of a fixed length, shortest pack first.

Documents are cut into pieces of at most one sequence. The packing is worked out on the histogram
of piece lengths, which has one entry per length whatever the size of the corpus: lengths are
placed from long to short, each into the least filled packs that have room. Packs that are filled
alike form one run of sequence numbers. Pieces then find their place by their rank among the pieces
of equal length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textpulse.sources.tables import new_output_dir, write_parquet

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class TokenIds(dict):
    """Token ids (little-endian, 4 bytes each) of words between white space, remembered up to a fixed number.

    This holds for tokenizers that ignore case and white space, and cut between letters or digits
    and the signs behind them.
    """

    LIMIT = 1_000_000
    SIGNS = bytes(range(33, 48)) + b":;=?@[\\]^_`{|}~"

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        head = word.rstrip(self.SIGNS)
        if head != word and head[-1:].isalnum() and b"<|" not in word:
            ids = self[head] + self[word[len(head):]]
        else:
            ids = np.array(self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        raw = (text or "").encode("utf-8")
        # Special tokens are the one thing whose case counts.
        return b"".join(map(self.__getitem__, (raw if b"<|" in raw else raw.lower()).split()))


@lru_cache(maxsize=1)
def known_ids(tokenizer: str) -> TokenIds:
    """The ids that this Python worker remembers from one task to the next."""
    return TokenIds(Tokenizer.from_str(tokenizer))


def tokenised_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``tokens`` ids of every text: doc_id, start, length, ids_crc32, doc_tokens. ``tokenizer``: its JSON."""
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = known_ids(sent.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = known.of(text) + end
                n = len(ids) // 4
                for start in range(0, n, tokens):
                    piece = ids[4 * start:4 * (start + tokens)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECES)


def shortest_pack_first(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows (length, first_rank, first_sequence, offset), sorted: the pieces of that length from this
    rank on lie at this offset in consecutive sequences, up to the next row's first rank.
    """
    places, packs, sequences = [], [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if packs and packs[0][0] + length <= tokens:
                filled, first, size = heapq.heappop(packs)
            else:
                filled, first, size = 0, sequences, left
                sequences += left
            used = min(left, size)
            places.append((length, rank, first, filled))
            if used < size:
                heapq.heappush(packs, (filled, first + used, size - used))
            if filled + length < tokens:
                heapq.heappush(packs, (filled + length, first, used))
            rank, left = rank + used, left - used
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every text into sequences of ``tokens`` ids.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    A null or blank text is its end id alone. Rows with the same or no doc_id are packed one by one.
    """
    folder = new_output_dir(docs.sparkSession, "pieces")
    # Stored first, since a range partitioning reads its input twice.
    pieces = write_parquet(tokenised_pieces(docs, tokenizer, tokens, end_id), f"{folder}/cut")
    # The position in a sorted partition ranks a piece without a window over all pieces of a length.
    pieces = (pieces.repartitionByRange("length", "doc_id", "start")
              .sortWithinPartitions("length", "doc_id", "start").withColumn("position", F.monotonically_increasing_id()))
    pieces = write_parquet(pieces, f"{folder}/sorted")
    # A sorted partition holds neighbouring lengths: about one row per length and partition in all.
    runs = pieces.groupBy("length", F.shiftright("position", 33).alias("part")).agg(
        F.min("position").alias("position"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("position")
    runs["rank"] = runs.groupby("length")["n"].cumsum() - runs["n"]
    places = shortest_pack_first({int(k): int(n) for k, n in runs.groupby("length")["n"].sum().items()}, tokens)
    sent = docs.sparkSession.sparkContext.broadcast((runs[["position", "rank"]].to_numpy(np.int64), places))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, places = sent.value
        keys = (places[:, 0] << 44) + places[:, 1]
        for batch in batches:
            run = runs[np.searchsorted(runs[:, 0], batch["position"], "right") - 1]
            rank = batch["position"].to_numpy() - run[:, 0] + run[:, 1]
            at = places[np.searchsorted(keys, (batch["length"].to_numpy() << 44) + rank, "right") - 1]
            yield batch.drop(columns="position").assign(sequence_id=at[:, 2] + rank - at[:, 1], offset=at[:, 3]).astype({"doc_id": "Int64"})

    return pieces.mapInPandas(place, f"{_PIECES}, sequence_id long, offset long")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """JSON of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(TOKENIZER_FILE))
