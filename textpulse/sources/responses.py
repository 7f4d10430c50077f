"""Raw answers of the search API: nested JSON whose fields come and go, as typed posts.

A body is parsed once into a variant value, and fields are read from it by path. So layout, order and
unknown fields don't matter, and a missing field is null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get(value: Column | str, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(value, path, type_)


def _values(value: Column | str, path: str, field: str) -> Column:
    """The field's values in a list of objects; empty if any part on the way is missing."""
    found = F.transform(_get(value, path, "array<variant>"), lambda x: _get(x, f"$.{field}"))
    return F.coalesce(F.filter(found, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def _id(value: Column | str, path: str) -> Column:
    """An id written as text or number, with every digit."""
    return _get(value, path).try_cast("bigint")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """``responses`` with ``answer``: the body as a variant, or null unless it is one complete JSON object."""
    # The parser stops after the first value. A last field behind the body shows that it read everything.
    end = uuid.uuid4().hex
    parsed = F.try_parse_json(F.concat(F.lit('{"answer":'), "body", F.lit(f',"{end}":1}}')))
    whole = _get("_parsed", f"$.{end}", "int").isNotNull() & F.schema_of_variant(_get("_parsed", "$.answer", "variant")).startswith("OBJECT")
    return responses.withColumn("_parsed", parsed).withColumn("answer", F.when(whole, _get("_parsed", "$.answer", "variant"))).drop("_parsed")


def response_posts(answers: DataFrame) -> DataFrame:
    """One row for each element of an answer's data list, with its place in it and the author's name from the same answer."""
    posts = answers.select("response_id", "search_kind", "fetched_at", _get("answer", "$.includes.users", "array<variant>").alias("people"),
                           F.posexplode(_get("answer", "$.data", "array<variant>")).alias("position", "post"))
    posts = posts.withColumn("author_id", _id("post", "$.author_id"))
    author = F.get(F.filter("people", lambda u: _id(u, "$.id") == F.col("author_id")), F.lit(0))
    return posts.select(
        "response_id", "position", "search_kind", "fetched_at", _id("post", "$.id").alias("post_id"), "author_id",
        _get(author, "$.username").alias("username"), _get("post", "$.created_at").try_cast("timestamp").alias("created_at"),
        _get("post", "$.text").alias("text"), _values("post", "$.entities.hashtags", "tag").alias("hashtags"),
        _values("post", "$.entities.mentions", "username").alias("users"))


def unreadable(answers: DataFrame) -> DataFrame:
    """Answers whose body is null or isn't one complete JSON object."""
    return answers.where("answer is null").select("response_id", "search_kind", "fetched_at", "body")


def without_posts(answers: DataFrame) -> DataFrame:
    """Readable answers without data that aren't empty result pages: the errors that the API reports."""
    missing = _get("answer", "$.data", "variant").isNull() & _get("answer", "$.meta", "variant").isNull()
    return answers.where(F.col("answer").isNotNull() & missing).select("response_id", "search_kind", "fetched_at", "body")
