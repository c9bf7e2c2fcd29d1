"""Spelling variants grouped by the permuterm index, at one edit's distance.

Every word is rotated around an end mark, so that any of its characters can come
last. Two words that differ in one character have a rotation each that is equal
but for the last character; a word with one character more has a rotation that
starts with a whole rotation of the shorter one and ends one character later. So
all words within one edit stand side by side once the rotations are sorted
without the edited character, and a scan of these groups tells each word how
many near words it has and which is the most frequent.

No pairs are listed: in a group all words are near each other, and each needs
only its size and its two most frequent words. A group has at most one word per
character of the alphabet, and one more.

Defined cases: a null text has no words; repeated documents count as often as
they stand; ties go to the first word in code-point order; words of any length
are used whole; an empty table gives an empty result; of the documents only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.components import store

LETTERS = r"([A-Za-zÀ-ÿ]+)"
END = "\0"
MIN_LENGTH = 5
MIN_COUNT = 3
TIMES = 2


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Every run of letters, with A-Z in lower case: doc_id, word."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(1))
    words = docs.select("doc_id", F.explode(runs).alias("run"))
    return words.select("doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` code points that occur at least ``min_count`` times: word, n."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(counts: DataFrame) -> DataFrame:
    """Rows (key, word, n, whole, own): all rotations, and those without their last character.

    Taking either of two equal neighbours out of a word gives the same shorter
    word; ``own`` marks the first of them, so that a pair counts once.
    """
    at, word = F.col("at"), F.col("word")
    rows = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head = F.concat(F.lit(END), F.substring(word, F.lit(1), at))
    rest = lambda skip: F.substring(word, at + 1 + skip, F.length(word))
    whole = F.struct(F.concat(rest(0), head).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("own"))
    first = (at == 0) | (F.substring(word, at + 1, F.lit(1)) != F.substring(word, at, F.lit(1)))
    short = F.struct(F.concat(rest(1), head).alias("key"), F.lit(False).alias("whole"), first.alias("own"))
    both = F.when(at < F.length(word), F.array(whole, short)).otherwise(F.array(whole))
    return rows.select("word", "n", F.inline(both))


def nearest_words(counts: DataFrame) -> DataFrame:
    """For each word with near ones: n_near, and the most frequent of them with its count (near, near_n)."""
    group = Window.partitionBy("key")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct("n", "word")
    groups = _rotations(counts).select(
        "word", "whole", "own",
        F.count("*").over(ranked).alias("size"),
        F.count_if("whole").over(ranked).alias("wholes"),
        F.count_if("own").over(ranked).alias("owns"),
        F.first(entry).over(ranked).alias("best"),
        F.nth_value(entry, 2).over(ranked).alias("second"),
    ).where("size > 1")
    others = F.when(F.col("whole"), F.col("owns")).when(F.col("own"), F.col("size") - 1).otherwise(F.col("size") - 1 - F.col("wholes"))
    other = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    found = groups.select("word", others.alias("others"), F.struct((-other["n"]).alias("less"), other["word"].alias("near")).alias("other"))
    found = found.groupBy("word").agg(F.sum("others").alias("n_near"), F.min("other").alias("other"))
    return found.select("word", "n_near", F.col("other.near").alias("near"), (-F.col("other.less")).alias("near_n"))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms (word, form): word, root. Each round doubles the steps taken."""
    roots = store(spark, forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = roots.select(F.col("word").alias("at"), F.col("root").alias("onward"))
        moved = roots.join(onward, F.col("root") == F.col("at"), "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        moved = store(spark, moved, "spelling")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(spark: SparkSession, counts: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word of ``counts`` (word, n) with its more usual spelling.

    ``form`` is the most frequent near word if it occurs at least ``times`` as
    often, else null; ``root`` is where the forms lead in the end, the word itself
    without a form. Further columns: n, n_near, form_n.
    """
    counts = store(spark, counts.select("word", "n"), "spelling")
    usual = F.col("near_n") >= times * F.col("n")
    words = counts.join(nearest_words(counts), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")
    )
    words = store(spark, words, "spelling")
    joined = words.join(_roots(spark, words.where("form is not null")), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
