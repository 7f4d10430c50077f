"""Spelling variants: words one edit apart, and the more frequent form that each rare one stands for.

A word is marked with a terminator and turned through all its rotations, as in a permuterm index. An edit
then happens at the end of a rotation: ``hause`` and ``house`` both have a rotation that starts with
``use$h`` and ends with the replaced letter, and ``huse`` has the rotation ``use$h`` itself. So the words
one replaced, inserted or deleted letter apart are those whose rotations lie in one prefix range, where
only the last letter is skipped. A range holds no more words than the alphabet has letters, and one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textpulse.sources.tables import new_output_dir, write_parquet

# Runs of letters of the Latin-1 range.
RUN = "[A-Za-zÀ-ÿ]+"
# Marks the end of a word; no word may contain it.
TERMINATOR = "\u0000"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, capitals, capitals.lower())


def word_occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the whole texts, with A-Z in lower case. Null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(RUN), F.lit(0))).alias("word"))


def frequent_words(occurrences: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): words of enough letters that occur often enough."""
    return occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of every word that has near ones; ``form`` is the most frequent of them.

    ``words`` holds distinct words with their counts ``n``. Ties go to the smaller word.
    """
    marked = F.concat("word", F.lit(TERMINATOR))
    places = words.select("word", "n", marked.alias("marked"), F.explode(F.sequence(F.lit(1), F.length(marked))).alias("at"))
    rotation = F.concat(F.expr("substring(marked, at + 1)"), F.expr("substring(marked, 1, at)"))
    turned = places.select("word", "n", rotation.alias("rotation"))
    skipped = F.expr("substring(rotation, 1, length(rotation) - 1)")
    last = F.expr("right(rotation, 1)")
    # Of equal letters in a row one deletion counts: each gives the same word.
    repeated = last == F.expr("right(rotation, 2)").substr(1, 1)
    ranges = turned.where(last != TERMINATOR).select(skipped.alias("prefix"), "word", "n", F.lit(True).alias("edited"), (~repeated).alias("deletes"))
    ranges = ranges.unionByName(turned.select(F.col("rotation").alias("prefix"), "word", "n", F.lit(False).alias("edited"), F.lit(False).alias("deletes")))
    members = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "edited", "deletes")))
    scanned = ranges.groupBy("prefix").agg(members.alias("members")).where(F.size("members") > 1)

    def others(own: Column) -> Column:
        return F.filter("members", lambda m: (m["word"] != own["word"]) & F.when(m["edited"] & own["edited"], True).otherwise(m["deletes"] | own["deletes"]))

    found = scanned.select(F.explode(F.transform("members", lambda m: F.struct(
        m["word"].alias("word"), F.size(others(m)).alias("near"), F.get(others(m), F.lit(0)).alias("best")))).alias("m")).select("m.*").where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("best.order", "best.word")).alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.order")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms ends that starts at each word. ``forms`` has (word, form), free of cycles.

    Each step doubles the length of chain that a row has followed, and is written, so that no plan grows.
    """
    folder, step = new_output_dir(forms.sparkSession, "spelling-roots"), 0
    roots = write_parquet(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").head(1):
            return roots
        step += 1
        roots = write_parquet(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"{folder}/{step}")


def spelling_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each frequent word with the form it is a variant of: word, form, root, n, n_near, form_n.

    ``occurrences`` has a column word, one row per occurrence; null words are ignored, other columns too. Two
    words are near if they differ by one inserted, deleted or replaced letter. ``form`` is the near word of
    largest count if that is at least ``ratio`` times the word's own, else null; ties go to the smaller word
    by code points. ``root`` follows the forms to the last, or is the word itself. ``ratio`` must exceed 1.
    """
    folder = new_output_dir(occurrences.sparkSession, "spelling")
    words = write_parquet(frequent_words(occurrences, min_length, min_count), f"{folder}/words")
    near = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= ratio * F.col("n")
    near = write_parquet(near.select("word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(common, F.col("form_n")).alias("form_n")), f"{folder}/near")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
