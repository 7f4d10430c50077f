"""Per-row text functions as Spark column expressions.

All of these run inside the JVM (regular expressions and higher-order array functions), so they
stay in whole-stage code generation. The one exception is accent folding, which needs Unicode
decomposition: it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Lower-case runs of two or more Unicode letters, digits or underscore (the default word tokens).
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Runs of Unicode letters or digits (tokens for place-name and search-term matching).
ALNUM_RUN_PATTERN = r"[\p{L}\p{N}]+"
# Runs of Unicode letters, digits or underscore (search tokens).
WORD_RUN_PATTERN = r"[\p{L}\p{N}_]+"

# Action verbs looked for in posts, matched case-insensitively as substrings.
ACTION_VERBS = ("donate", "volunteer", "evacuate")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of >= 2 Unicode letters, digits or underscore, in text order."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_TOKEN_PATTERN), 0)


def alnum_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(ALNUM_RUN_PATTERN), 0)


def search_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of Unicode letters, digits or underscore (any length)."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(WORD_RUN_PATTERN), 0)


def whitespace_tokens(text: Column | str) -> Column:
    """Whitespace-separated pieces, case kept, no empty pieces."""
    return F.filter(F.split(_c(text), r"(?U)\s+"), lambda t: F.length(t) > 0)


def clean_post_tokens(text: Column | str, mode: str = "strict") -> Column:
    """Clean a post into lower-case word tokens for topic modelling and classic features.

    ``strict`` (default): drop handles (``@`` plus the following non-space characters), drop links
    (``http`` plus the following non-space characters), turn every character that is not an ASCII
    letter into a space, split ``aB`` into ``a B``, split on white space, keep words longer than
    three characters, lower-case.

    ``camel_all``: as strict, but a space goes before every capital letter and words of three or
    more characters are kept. ``letters``: handles are not removed (only letters survive, so a
    handle's name stays as a word), otherwise as strict.
    """
    if mode not in ("strict", "camel_all", "letters"):
        raise ValueError(f"unknown cleaning mode {mode!r}")
    t = _c(text)
    if mode != "letters":
        t = F.regexp_replace(t, r"(?U)@\S*", "")
    t = F.regexp_replace(t, r"(?U)http\S*", "")
    t = F.regexp_replace(t, r"[^a-zA-Z]", " ")
    if mode == "camel_all":
        t = F.regexp_replace(t, r"([A-Z])", " $1")
    else:
        t = F.regexp_replace(t, r"([a-z])([A-Z])", "$1 $2")
    words = F.split(t, r"\s+")
    shortest = 3 if mode == "camel_all" else 4
    return F.transform(F.filter(words, lambda w: F.length(w) >= shortest), lambda w: F.lower(w))


def remove_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens that belong to a (lower-case) word set; order and repeats kept.

    The set is a bounded lookup list; ``isin`` with a literal list becomes a hash-set lookup.
    """
    stop = sorted(set(words))
    if not stop:
        return _c(tokens)
    return F.filter(_c(tokens), lambda t: ~t.isin(stop))


def with_bigrams(tokens: Column | str) -> Column:
    """Tokens followed by every adjacent pair joined by one space, in order."""
    toks = _c(tokens)
    # zip each token with its successor: the token array is evaluated a fixed number of times,
    # not once per element as an index lookup inside the lambda would be
    following = F.slice(toks, 2, 1 << 30)
    pairs = F.zip_with(toks, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(toks, F.filter(pairs, lambda p: p.isNotNull()))


def lemma_tokens(text: Column | str) -> Column:
    """Whitespace pieces trimmed of leading/trailing characters that are not letters or digits."""
    pieces = F.split(_c(text), r"(?U)\s+")
    trimmed = F.transform(
        pieces, lambda p: F.regexp_replace(p, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    )
    return F.filter(trimmed, lambda p: F.length(p) > 0)


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if unicodedata.category(ch) != "Mn")


@F.pandas_udf(StringType())
def strip_accents(text: pd.Series) -> pd.Series:
    """Unicode canonical decomposition with combining marks removed (Arrow-batched)."""
    return text.map(_fold, na_action="ignore")


def post_tokens(text: Column | str) -> Column:
    """Social-media tokens: lower-cased; handles removed; runs of 3+ equal characters cut to 3.

    Keeps URLs, hashtags, emoticons and words (with inner apostrophes or hyphens) as single
    tokens; any other non-space character is a token of its own.
    """
    t = F.lower(_c(text))
    t = F.regexp_replace(t, r"(?U)(^|[^\w])@\w+", "$1")
    t = F.regexp_replace(t, r"(.)\1{2,}", "$1$1$1")
    pattern = (
        r"https?://\S+"
        r"|[<>]?[:;=8][\-o\*']?[\)\]\(\[dDpP/\:\}\{@\|\\]"
        r"|[\)\]\(\[dDpP/\:\}\{@\|\\][\-o\*']?[:;=8][<>]?"
        r"|<3"
        r"|#[\p{L}\p{N}_]+"
        r"|[\p{L}\p{N}_]+(?:['\-][\p{L}\p{N}_]+)*"
        r"|[^\s]"
    )
    return F.regexp_extract_all(t, F.lit(pattern), 0)


def action_verbs(text: Column | str) -> Column:
    """Every case-insensitive occurrence of an action verb, as written, in text order."""
    return F.regexp_extract_all(_c(text), F.lit("(?i)(" + "|".join(ACTION_VERBS) + ")"), 1)


def urls(text: Column | str) -> Column:
    """Every maximal substring starting with http:// or https:// up to the next white space."""
    return F.regexp_extract_all(_c(text), F.lit(r"(?U)(https?://\S+)"), 1)


def retweet_author(text: Column | str) -> Column:
    """ASCII letters, digits or underscore after the first 'RT @'; null if none."""
    after = F.regexp_extract(_c(text), r"RT @([A-Za-z0-9_]*)", 1)
    return F.when(after == "", F.lit(None).cast("string")).otherwise(after)


def verb_text(verbs: Column | str) -> Column:
    """Lower-cased distinct verbs, ascending, joined by ' or '."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(_c(verbs), F.lower))), " or ")


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(_c(text))
