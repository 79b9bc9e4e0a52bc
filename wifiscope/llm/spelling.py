"""Groups of spelling variants: words one letter apart, led by the most frequent.

Every rotation of a word and its end mark starts just behind some letter, so the
rotation without its last character, its stem, is the word with that letter
skipped.  Words that differ in one replaced letter have a stem in common, and a
word with a letter more has the whole rotation of the shorter word as a stem.
Rotations are therefore brought together by stem, and every group holds
neighbours only: at most one shorter word and one word for each letter of the
alphabet.  A group gives each member its number of neighbours there and the most
frequent of them; pairs are never written out.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiscope.sources.tables import remove_own_folder, stage_table

WORD = r"[A-Za-zÀ-ÿ]+"
END = "$"
SHORTEST = 5
FEWEST = 3
#: A word's form is at least so many times as frequent as the word.
LEAD = 2


def word_counts(documents: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(word, n) of words of at least ``shortest`` letters that occur ``fewest`` times; A to Z count as lower case."""
    words = documents.select(F.explode(F.regexp_extract_all(f"`{text}`", F.lit(WORD), F.lit(0))).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    long = words.where(F.length("word") >= shortest).groupBy(lower.alias("word"))
    return long.agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _stems(words: DataFrame) -> DataFrame:
    """(stem, member): each word with each letter skipped, and each whole rotation.

    ``member.skips`` is false for whole rotations.  ``member.longer`` tells that
    the stem may be a shorter word: of a run of equal letters only the first
    skipped one counts, since skipping the others gives the same word.
    """
    letter = lambda i: F.substring("word", i, F.lit(1))
    turned = lambda behind, before: F.concat(F.substring("word", behind, F.length("word")), F.lit(END), F.substring("word", F.lit(1), before))
    member = lambda skips, longer: F.struct((-F.col("n")).alias("order"), "word", skips.alias("skips"), longer.alias("longer")).alias("member")
    places = F.sequence(F.lit(1), F.length("word"))
    skipped = F.transform(places, lambda i: F.struct(turned(i + 1, i - 1).alias("stem"), member(F.lit(True), (i == 1) | (letter(i) != letter(i - 1)))))
    whole = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.struct(turned(i, i - 1).alias("stem"), member(F.lit(False), F.lit(False))))
    return words.select(F.inline(F.concat(skipped, whole)))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n, n_near, nearest) of distinct words (word, n).

    ``n_near`` counts the words that one inserted, deleted or replaced letter
    leads to; ``nearest`` is the most frequent of them, ties to the first in
    code-point order, as a struct of ``order`` (its n below 0) and ``word``.
    """
    groups = _stems(words).groupBy("stem").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    is_near = lambda a, b: (a["skips"] & b["skips"] & (a["word"] != b["word"])) | (a["skips"] != b["skips"]) & (a["longer"] | b["longer"])
    found = groups.select("members", F.explode("members").alias("own"))
    found = found.select("own.word", F.filter("members", lambda other: is_near(F.col("own"), other)).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda m: F.struct(m["order"].alias("order"), m["word"].alias("word"))))
    near = found.select("word", F.lit(None).cast("long").alias("n"), F.size("near").alias("n_near"), best.alias("nearest"))
    alone = words.select("word", "n", F.lit(0).alias("n_near"), F.lit(None).cast(near.schema["nearest"].dataType).alias("nearest"))
    return near.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that forms (word, form) lead to.

    Every round doubles the steps that a word has come, so the rounds grow with
    the logarithm of the longest chain.  Forms must not lead in a circle.
    """
    spark = forms.sparkSession
    reached, folder = stage_table(spark, forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved, made = stage_table(spark, moved, "word-roots")
        remove_own_folder(spark, folder)
        reached, folder = moved.select("word", "root"), made
        if moved.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, lead: int = LEAD) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct words (word, n).

    ``form`` is the word's most frequent neighbour if that is at least ``lead``
    times as frequent, and null otherwise.  ``root`` is where forms lead from the
    word, at last, or the word itself.  Words are made of letters, so they hold
    no end mark.
    """
    if lead < 2:
        raise ValueError("forms lead to an end only if each is more frequent than the last")
    found = neighbours(words).withColumn("form_n", -F.col("nearest.order"))
    found = found.withColumn("form_n", F.when(F.col("form_n") >= lead * F.col("n"), F.col("form_n")))
    found = found.select("word", F.when(F.col("form_n").isNotNull(), F.col("nearest.word")).alias("form"), "n", "n_near", "form_n")
    found, _ = stage_table(words.sparkSession, found, "word-forms")
    roots = last_forms(found.where("form is not null"))
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
