"""Per-row text expressions on small rows built here (including odd rows: nulls, empty, accents)."""

from pyspark.sql import functions as F

from textpulse.functions import text as tx
from textpulse.operators import models as md


def _one(spark, col, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(col).collect()]


def test_word_tokens_are_unicode_aware(spark):
    got = _one(spark, tx.word_tokens("t"), ["Fuego en São Paulo!! a b_c 12", None, ""])
    assert got[0] == ["fuego", "en", "são", "paulo", "b_c", "12"]
    assert got[1] is None
    assert got[2] == []


def test_bigrams_follow_unigrams_in_order(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(tx.with_bigrams("t")).collect()]
    assert got == [["a", "b", "c", "a b", "b c"], ["x"], []]


def test_remove_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "fire", "the", "fire", "and"],)], "t array<string>")
    assert df.select(tx.remove_words("t", ["the", "and"])).first()[0] == ["fire", "fire"]


def test_strip_accents_folds_combining_marks(spark):
    got = _one(spark, tx.strip_accents(F.col("t")), ["Évacuation à Zürich, niño", None])
    assert got == ["Evacuation a Zurich, nino", None]


def test_clean_post_tokens_drop_handles_links_and_short_words(spark):
    got = _one(spark, tx.clean_post_tokens("t"), ["@someone Big fireNear http://x.example/aS the Town"])[0]
    assert "someone" not in got and all(len(w) > 3 for w in got)
    assert "fire" in got and "near" in got and "town" in got


def test_post_tokens_keep_tags_and_shorten_runs(spark):
    got = _one(spark, tx.post_tokens("t"), ["@user Soooooo scary #Flood :) https://t.example/1"])[0]
    assert "#flood" in got and ":)" in got and "https://t.example/1" in got
    assert "sooo" in got and "user" not in got and "@user" not in got


def test_action_fields(spark):
    # a made-up post
    text = "RT @helper_1: Please DONATE and volunteer https://a.example/x and https://b.example/y"
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(tx.action_verbs("t").alias("v"), tx.urls("t").alias("u"), tx.retweet_author("t").alias("a")).first()
    assert [v.lower() for v in r["v"]] == ["donate", "volunteer"]
    assert r["u"] == ["https://a.example/x", "https://b.example/y"]
    assert r["a"] == "helper_1"


def test_classifier_terms_fold_then_pair(spark):
    df = spark.createDataFrame([(1, "Évacuez Zürich maintenant")], "id int, t string")
    got = md.with_classifier_terms(df, "t", ["id"]).first()["terms"]
    assert got == ["evacuez", "zurich", "maintenant", "evacuez zurich", "zurich maintenant"]


def test_cleaning_modes(spark):
    # a made-up post
    text = "@aid_team FireTruck at http://x.example/aSb near Big River"
    df = spark.createDataFrame([(text,)], "t string")
    strict, camel, letters = df.select(
        tx.clean_post_tokens("t"), tx.clean_post_tokens("t", "camel_all"), tx.clean_post_tokens("t", "letters")).first()
    assert strict == ["fire", "truck", "near", "river"]
    assert camel == ["fire", "truck", "near", "big", "river"]
    assert "team" in letters and "near" in letters
