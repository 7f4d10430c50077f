"""Text-file sources and sinks: explicit schemas, tagging, and an exact round trip."""

import os
import tempfile
from collections import Counter

from textpulse.sources import responses
from textpulse.sources.tables import read_corpus_files, read_delimited, read_typed_corpus, write_corpus_files, write_delimited


def test_tab_separated_corpus_round_trip(spark):
    # made-up corpus rows, one with a null label and one with a tab-free odd text
    rows = [(1, "Flood water rising near the bridge", "caution_and_advice"), (2, "  ", None),
            (3, "Évacuation en cours, restez prudents", "displaced_people_and_evacuations")]
    df = spark.createDataFrame(rows, "tweet_id bigint, tweet_text string, class_label string")
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-test-"), "corpus")
    write_delimited(df, out)
    back = read_delimited(spark, out)
    assert [f.simpleString() for f in back.schema.fields] == [
        "tweet_id:bigint", "tweet_text:string", "class_label:string"]
    assert sorted(back.collect()) == sorted(df.collect())


def test_typed_corpus_tags_type_and_split(spark):
    base = tempfile.mkdtemp(prefix="tsv-test-")
    paths = {}
    for t, s, i in (("fire", "train", 1), ("flood", "test", 2)):
        p = os.path.join(base, f"{t}_{s}")
        write_delimited(spark.createDataFrame([(i, f"text {i}", "not_humanitarian")],
                                              "tweet_id bigint, tweet_text string, class_label string"), p)
        paths[(t, s)] = p
    got = sorted((r["tweet_id"], r["disaster_type"], r["split"]) for r in read_typed_corpus(spark, paths).collect())
    assert got == [(1, "fire", "train"), (2, "flood", "test")]


def test_arrays_are_written_as_json(spark):
    df = spark.createDataFrame([(1, ["Port Kai", "Lowa"])], "post_id bigint, locations array<string>")
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-test-"), "posts")
    write_delimited(df, out)
    back = read_delimited(spark, out, "post_id bigint, locations string")
    assert back.first()["locations"] == '["Port Kai","Lowa"]'


# Texts made up to hold everything that a separated file could break on.
AWKWARD = ["a\tb", "\t", '"', '""', 'a"b', '"a"', "\\", '\\"', "a\\", "\\N", "\n", "a\nb", "\r", "a\rb", "\r\n", "a\r\n", " lead", "trail ", " ", "", None,
           "\x00", "a\x00b", "\ufeffbom", "\u2028", "\x85x", "#c", "é😀", "null", "tweet_text", "x" * 200_000, '"\n"\t"', "\x0b\x0c", "a\"\r\n\"b"]


def test_corpus_files_give_back_every_text(spark):
    rows = [(i, text, AWKWARD[7 * i % len(AWKWARD)], "fire" if i % 3 else "mud_slide", "train" if i % 2 else "test") for i, text in enumerate(AWKWARD)]
    rows += [rows[0], (None, None, None, "fire", "dev"), (None, "", "", "fire", "dev"), (None, "", None, "fire", "dev")]
    df = spark.createDataFrame(rows, "tweet_id bigint, tweet_text string, class_label string, disaster_type string, split string")
    out = os.path.join(tempfile.mkdtemp(prefix="tsv-test-"), "a+b c")
    write_corpus_files(df, out)
    back = read_corpus_files(spark, out)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_a_single_file_names_its_type_and_split(spark):
    folder = tempfile.mkdtemp(prefix="tsv-test-")
    for name, text in (("flood_dev.tsv", '7\t"two\nlines, ""quoted"""\tnot_humanitarian\n'), ("notes.tsv", "8\tplain\t\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write("tweet_id\ttweet_text\tclass_label\n" + text)
    assert sorted(map(tuple, read_corpus_files(spark, folder).collect())) == [
        (7, 'two\nlines, "quoted"', "not_humanitarian", "flood", "dev"), (8, "plain", None, None, None)]


def test_answers_of_any_layout_become_posts(spark):
    # Made-up answers of a search API, whole and broken ones.
    bodies = [
        '{"meta": {"x": [1]}, "data": [{"text": "a\\n\\"b\\" \\u00e9\\\\", "id": 9223372036854775807, "author_id": "7", "new": {}}, {}], '
        '"includes": {"users": [{"id": "6", "username": "six"}, {"username": "seven", "id": 7}]}}',
        ' {"data":[{"id":"3","created_at":"2026-03-07T13:38:19.5+01:00","entities":{"hashtags":[{"tag":"A"},{"tag":"b"}],"mentions":null}}]}\n',
        '{"data": [{"id": "4"}]} {}', '{"data": [{"id": "4"}]}, {"data": []}', '{"data": [{"id": "4"}', '[{"data": [{"id": "4"}]}]', '"data"', "", None,
        "<html></html>", '{"meta": {"result_count": 0}}', '{"title": "Too Many Requests", "status": 429}', '{"Data": [{"id": "4"}], "meta": {}}', '{"data": {}}']
    table = spark.createDataFrame([(i, "fire", None, b) for i, b in enumerate(bodies)], "response_id long, search_kind string, fetched_at timestamp, body string")
    answers = responses.parse_bodies(table)
    posts = {(r["response_id"], r["position"]): r for r in responses.response_posts(answers).collect()}
    assert posts.keys() == {(0, 0), (0, 1), (1, 0)}
    first, second, third = (posts[k] for k in sorted(posts))
    assert (first["post_id"], first["author_id"], first["username"], first["text"]) == (9223372036854775807, 7, "seven", 'a\n"b" é\\')
    assert (second["post_id"], second["text"], second["username"], second["hashtags"]) == (None, None, None, [])
    assert (third["hashtags"], third["users"], str(third["created_at"])[-15:]) == (["A", "b"], [], "12:38:19.500000")
    assert {r["response_id"] for r in responses.unreadable(answers).collect()} == set(range(2, 10))
    assert {r["response_id"] for r in responses.without_posts(answers).collect()} == {11}
