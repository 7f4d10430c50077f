"""Token counts of documents under a byte-level BPE tokenizer, without making token ids.

Such a tokenizer first cuts a text into pre-tokens (a word with the space before it, a number, signs,
white space) and then splits each of them on its own. So each Python worker counts the pieces of a
distinct pre-token once, joins them to the pre-token frequencies of its documents, and sums. This join never
leaves the task: common pre-tokens need no shuffle and can't pile up anywhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textpulse.llm.packing import read_tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# The tokenizer's own pattern for pre-tokens.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Letters whose classes all Unicode versions share; texts with others are cut by the tokenizer itself.
SETTLED = regex.compile(r"[\x00-ԯ‐-‧‰-⁞₠-€ぁ-ゖァ-ヺ一-龥가-힣]*")


class PieceCounts(dict):
    """Number of tokens of each distinct pre-token, remembered up to a fixed number."""

    LIMIT = 1_000_000

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[pre_token] = len(self.tokenizer.encode(pre_token, add_special_tokens=False))
        return value


@lru_cache(maxsize=1)
def known_counts(tokenizer: str) -> PieceCounts:
    """The counts that this Python worker remembers from one task to the next."""
    return PieceCounts(Tokenizer.from_str(tokenizer))


def pre_tokens(part: str, tokenizer: Tokenizer) -> list[str]:
    if SETTLED.fullmatch(part):
        return PRE_TOKEN.findall(part)
    return [part[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(part)]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text. ``tokenizer``: its JSON.

    Special tokens written out in a text count as one token each, as the tokenizer takes them.
    Null and empty texts have 0 bytes and 0 tokens. Repeated rows repeat.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = known_counts(sent.value)
        model = pieces.tokenizer
        special = regex.compile("|".join(regex.escape(t.content) for t in model.get_added_tokens_decoder().values()) or r"(?!)")
        for batch in texts:
            totals = []
            for text in batch:
                parts = special.split(text) if text else []
                frequencies = Counter(t for part in parts for t in pre_tokens(part, model)) if len(parts) > 1 else Counter(
                    pre_tokens(text, model) if text else ())
                totals.append(max(len(parts) - 1, 0) + sum(pieces[t] * n for t, n in frequencies.items()))
            yield pd.Series(totals, dtype="int64")

    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count("text").alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, data_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer(TOKENIZER_FILE))
