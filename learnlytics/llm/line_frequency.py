"""Quality rules by cross-document line frequency, with DataFrame functions only.

Lines are hashed in normal form and the distinct pages that hold them are
counted per host, near copies of a page once. Lines on more than ``max_share``
of a host's pages are removed, if these are more than ``max_pages``. A document
that loses most of its characters this way is depleted and rejected. Two fixed
rules reject first: too few words, and too many words within repeated
eight-word windows.

Defined cases: a null or empty text has no words and fails the fixed rules; a
null source is a host of its own; rows with the same doc_id are judged each by
its own text; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.lines import BLANKS, SPACE, document_lines, drop_lines, frequent_lines, mark_lines
from learnlytics.sources.tables import read_table

MAX_SHARE = 0.1
MAX_PAGES = 10
MAX_COMMON_SHARE = 0.7
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words in windows of WINDOW words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
        beside = lambda s, k, step: F.coalesce(F.get(s, k + step)["v"] == F.get(s, k)["v"], F.lit(False))
        twice = _once(
            ordered,
            lambda s: F.transform(s, lambda x, k: F.when((F.when(k > 0, beside(s, k, -1)).otherwise(False)) | beside(s, k, 1), x["i"])),
        )
        starts = F.array_sort(F.array_compact(twice))
        new = _once(
            starts,
            lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
        )
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)

    windows = _once(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        ),
    )
    counted = _once(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w))
    )
    return F.when(F.size(hashes) > WINDOW, counted).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per document: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    by_words = F.transform(
        F.array(F.array_remove(F.split(text, SPACE), "")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _once(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).alias("n_repeat_words"),
        ),
    )
    found = docs.select(
        "doc_id",
        F.xxhash64("text").alias("page"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.inline(by_words),
    )
    return found.select("doc_id", "page", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def common_lines(docs: DataFrame, max_pages: int = MAX_PAGES, max_share: float = MAX_SHARE) -> DataFrame:
    """Per document that holds lines above the limit of its host: those lines.

    The limit is ``max_share`` of the host's pages, but at least ``max_pages``.
    """
    lines = document_lines(docs)
    return mark_lines(lines, frequent_lines(docs, lines, max_share, max_pages + 1))


def judge_documents(docs: DataFrame, max_pages: int = MAX_PAGES, max_common_share: float = MAX_COMMON_SHARE) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``kept`` and its lines above the limit.

    A document is depleted if more than ``max_common_share`` of the characters
    of its words lie in lines above the limit.
    """
    marks = common_lines(docs, max_pages).withColumnsRenamed({"doc_id": "marked_id", "page": "marked_page"})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = text_statistics(docs).withColumn("base_failed", failed)
    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("page") == F.col("marked_page"))
    judged = judged.join(marks, same, "left").drop("marked_id", "marked_page")
    share = F.coalesce("common_chars", F.lit(0)) / F.greatest(F.col("word_chars") + F.col("n_words"), F.lit(1))
    judged = judged.withColumn("common_share", share).drop("common_chars")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("common_share") <= max_common_share))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their lines above the limit; columns as given."""
    judged = judge_documents(docs).where("kept").groupBy("doc_id", "page").agg(F.first("common_lines").alias("common_lines"))
    return drop_lines(docs, judged, "inner")


def line_frequency_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdicts over all documents."""
    return judge_documents(read_table(spark, base, "documents")).drop("common_lines", "page")
