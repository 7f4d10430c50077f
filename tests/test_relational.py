"""Relational operators against brute-force versions on small rows built here (with ties and a hot group)."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from textpulse.operators import actions, graph, places
from textpulse.operators.ranking import group_rank
from textpulse.operators.topk import top_k_per_group


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_salted_top_k_equals_plain_ranking(spark):
    rnd = random.Random(5)
    # one hot group holds most rows; scores repeat so the order needs the id as tie breaker
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", i, rnd.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id int, score int")
    order = [F.col("score").desc(), F.col("id")]
    got = top_k_per_group(df, ["g"], order, 7, salts=8)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 7")
    assert _rows(got, "g", "id", "rank") == _rows(want, "g", "id", "rank")


def test_distributed_rank_equals_window_rank(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("abc"), i, float(rnd.randint(0, 4))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    order = [F.col("v"), F.col("id")]
    got = group_rank(df, ["g"], order, "rank", cum_of="v", cum_col="cum")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).withColumn(
        "cum", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    assert _rows(got, "g", "id", "rank", "cum") == _rows(want, "g", "id", "rank", "cum")


def test_location_pairs_count_repeats_multiplicatively(spark):
    rows = [(1, "c1", ["B", "A", "B", "Z"]), (2, "c1", ["A", "B"]), (3, "c2", ["A"]), (4, "c2", [])]
    posts = spark.createDataFrame(rows, "post_id long, class_label string, locations array<string>")
    edges = graph.location_pairs(posts, ["A", "B"])
    got = _rows(edges, "class_label", "location_x", "location_y", "n_pairs")
    assert got == [("c1", "B", "A", 3)]
    assert _rows(graph.class_subgraph(edges, "c1"), "location_x", "location_y", "n_pairs") == [("B", "A", 3)]
    assert graph.class_subgraph(edges, "c2").count() == 0


def test_extract_locations_longest_name_in_text_order(spark):
    # a made-up gazetteer and posts
    gaz = spark.createDataFrame([("Port Kai", "a", 1.0, 2.0, None, "X"), ("Port", "b", 1.0, 2.0, 3.0, "X"),
                                 ("Lowa", "c", 0.0, 0.0, 0.0, "Y")],
                                "name string, address string, latitude double, longitude double, altitude double,"
                                " country string")
    posts = spark.createDataFrame([(1, "Flooding in port kai and LOWA, then Port Kai again"), (2, None), (3, "nothing")],
                                  "post_id long, text string")
    got = {r["post_id"]: r["locations"] for r in places.extract_locations(posts, gaz).collect()}
    assert got[1] == ["Port Kai", "Lowa", "Port Kai"]
    assert got[3] == [] and 2 not in got


def test_dedupe_and_recommendation_message(spark):
    # made-up posts: three copies of one text, one of them without a creation time
    t0 = datetime(2026, 3, 5, 10, tzinfo=timezone.utc)
    text = "RT @aid_org: DONATE now https://give.example/a and https://give.example/b"
    rows = [(5, 50, t0, text), (3, 30, None, text), (4, 40, t0 + timedelta(hours=1), text), (6, 60, t0, "other")]
    posts = spark.createDataFrame(rows, "post_id long, author_id long, created_at timestamp, text string")
    deduped = actions.dedupe_with_count(posts)
    first = {r["text"]: r for r in deduped.collect()}[text]
    assert first["tweet_count"] == 3 and first["post_id"] == 5
    labels = spark.createDataFrame([(5, actions.ACTION_CLASS), (6, actions.ACTION_CLASS)],
                                   "post_id long, class_label string")
    profiles = spark.createDataFrame([(50, "Someone", "someone")], "author_id long, name string, username string")
    msgs = sorted((r["url_pos"], r["message"]) for r in actions.recommendations(deduped, labels, profiles).collect())
    assert msgs[0][1].startswith("aid_org and 2 others recommend you donate.")
    assert msgs[0][1].endswith("https://give.example/a")
    assert msgs[1][1] == "Please also consider donating to https://give.example/b"


def test_collocation_scores_equal_brute_force(spark):
    from collections import Counter

    from textpulse.operators import features as ft

    rnd = random.Random(11)
    words = ["fire", "truck", "near", "river", "smoke", "alert", "rescue"]
    docs = []
    for _ in range(60):
        toks = [rnd.choice(words) for _ in range(rnd.randint(0, 8))]
        if rnd.random() < 0.5:
            toks += ["fire", "truck"]
        docs.append((toks,))
    df = spark.createDataFrame(docs, "tokens array<string>")
    got = {(r["token_a"], r["token_b"]): r["score"] for r in ft.collocation_scores(df, 3, 0.02).collect()}
    uni = Counter(t for (toks,) in docs for t in toks)
    pairs = Counter((a, b) for (toks,) in docs for a, b in zip(toks, toks[1:]))
    v = len(uni)
    want = {p: (n - 3) * v / (uni[p[0]] * uni[p[1]]) for p, n in pairs.items()}
    want = {p: s for p, s in want.items() if s > 0.02}
    assert want and set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)


def test_networks_follow_long_chains_of_places(spark):
    from textpulse.operators import graph

    # Place k is mentioned with the next one k times, so each one's partner is the next.
    chain = [("fire", [f"p{k:02}", f"p{k + 1:02}", f"p{k:02}"]) for k in range(1, 13) for _ in range(k)]
    posts = [*chain, ("fire", ["alone"]), ("fire", []), ("flood", ["p01", "p09"]), ("fire", ["b", "a", "c"])]
    found = {(r["disaster_kind"], r["location"]): tuple(r)[2:] for r in graph.partner_networks(
        graph.place_partners(spark.createDataFrame(posts, "disaster_kind string, locations array<string>"))).collect()}
    assert {found["fire", f"p{k:02}"][3] for k in range(1, 14)} == {"p12"}
    assert found["fire", "p05"] == (9, "p06", 5, "p12") and found["fire", "alone"] == (1, None, 0, "alone")
    assert found["flood", "p09"] == (1, "p01", 1, "p01")
    assert [found["fire", x] for x in "abc"] == [(1, "b", 1, "a"), (1, "a", 1, "a"), (1, "a", 1, "a")]
    empty = spark.createDataFrame([], "disaster_kind string, locations array<string>")
    assert graph.partner_networks(graph.place_partners(empty)).count() == 0
