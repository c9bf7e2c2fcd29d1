"""Lines of documents and the documents they are shared by, with DataFrame functions only.

A line counts if it holds a word. Lines are compared in lower case, without
white space at the ends. Copies and near copies of a page count once, so they
don't turn its own sentences into boilerplate.

Near copies are found by the least hashes of their word pairs: a page is
compared with the first page of its host that has one of its KEYS least hashes
among its own, and is a near copy if their SKETCH least hashes agree enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.components import store

BLANKS = " \t\n\x0b\f\r"
SPACE = r"[ \t\n\x0B\f\r]++"
SKETCH, KEYS = 24, 6
ALIKE = 0.7


def normal_line(line: Column) -> Column:
    return F.lower(F.btrim(line, F.lit(BLANKS)))


def line_key(line: Column) -> Column:
    return F.xxhash64(normal_line(line))


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: doc_id, host, page (hash of the text), place (in the text), line (hash), chars.

    The rows are stored in the job's shared folder, as they are read several times.
    """
    lines = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        F.xxhash64("text").alias("page"),
        F.posexplode(F.split("text", "\n")).alias("place", "raw"),
    )
    lines = lines.select("doc_id", "host", "page", "place", normal_line(F.col("raw")).alias("normal")).where("normal <> ''")
    lines = lines.select("doc_id", "host", "page", "place", F.xxhash64("normal").alias("line"), F.length("normal").alias("chars"))
    return store(docs.sparkSession, lines, "lines")


def pages_per_line(lines: DataFrame) -> DataFrame:
    """Distinct pages of each host that hold a line: host, line, pages."""
    once = lines.groupBy("host", "line", "page").agg(F.lit(1).alias("one"))
    return once.groupBy("host", "line").agg(F.count("*").alias("pages"))


def _alike(a: Column, b: Column) -> Column:
    """Whether the word pairs behind two sketches have an estimated Jaccard similarity of at least ALIKE."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(least, F.array_intersect(a, b))) >= ALIKE * F.size(least)


def near_pages(docs: DataFrame) -> DataFrame:
    """Pages that are near copies of an earlier page of their host: host, page, original."""
    texts = docs.where(F.col("text").isNotNull())
    words = F.array_remove(F.split(F.lower("text"), SPACE), "")
    pages = texts.select(F.col("source").alias("host"), F.xxhash64("text").alias("page"), words.alias("words"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.hash(a, b))
    pages = pages.select("host", "page", F.slice(F.array_sort(F.array_distinct(pairs)), 1, SKETCH).alias("sketch"))
    pages = store(docs.sparkSession, pages, "sketches")
    keys = pages.select("host", "page", "sketch", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    first = keys.groupBy(F.col("host").alias("at"), F.col("key").alias("shared"))
    first = first.agg(F.min("page").alias("original"), F.min_by("sketch", "page").alias("other"))
    same = F.col("host").eqNullSafe(F.col("at")) & (F.col("key") == F.col("shared")) & (F.col("page") > F.col("original"))
    return keys.join(first, same).where(_alike(F.col("sketch"), F.col("other"))).groupBy("host", "page").agg(F.min("original").alias("original"))


def frequent_lines(docs: DataFrame, lines: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Those of the documents' ``lines`` on at least ``min_pages`` and more than ``ratio`` of their host's pages: host, line, pages, host_pages."""
    near = store(docs.sparkSession, near_pages(docs), "near_pages").select(F.col("host").alias("near_host"), F.col("page").alias("near_page"), "original")
    pages = docs.where(F.col("text").isNotNull()).select(F.col("source").alias("host"), F.xxhash64("text").alias("page")).distinct()

    def originals(rows: DataFrame) -> DataFrame:
        same = F.col("host").eqNullSafe(F.col("near_host")) & (F.col("page") == F.col("near_page"))
        return rows.join(near, same, "left").withColumn("page", F.coalesce("original", "page"))

    totals = originals(pages).select(F.col("host").alias("site"), "page").distinct().groupBy("site").agg(F.count("*").alias("host_pages"))
    # Near copies only lower a line's count, so lines on too few pages are out before.
    often = pages_per_line(lines).where(F.col("pages") >= min_pages).select(F.col("host").alias("at"), F.col("line").alias("often"))
    lines = lines.join(often, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("often")), "left_semi")
    counts = pages_per_line(originals(lines.select("host", "line", "page").distinct())).where(F.col("pages") >= min_pages)
    joined = counts.join(totals, F.col("host").eqNullSafe(F.col("site")))
    return joined.where(F.col("pages") > ratio * F.col("host_pages")).select("host", "line", "pages", "host_pages")


def mark_lines(lines: DataFrame, common: DataFrame) -> DataFrame:
    """Per document (doc_id, page) that holds lines of ``common`` (host, line): their hashes and characters.

    A missing host is a host of its own. A row that stands twice counts once.
    """
    common = common.select(F.col("host").alias("at"), F.col("line").alias("marked"))
    hit = lines.join(common, F.col("host").eqNullSafe(F.col("at")) & (F.col("line") == F.col("marked")))
    hit = hit.select("doc_id", "page", "place", "line", "chars").distinct()
    return hit.groupBy("doc_id", "page").agg(F.collect_set("line").alias("common_lines"), F.sum("chars").alias("common_chars"))


def drop_lines(docs: DataFrame, marks: DataFrame, how: str = "left") -> DataFrame:
    """The documents without their marked lines; all columns stay, ``n_chars`` follows the text.

    ``marks`` has one row per doc_id and page. Documents without a marked line keep their
    text byte for byte; with ``how`` "inner", documents without a row go.
    """
    marks = marks.select(F.col("doc_id").alias("marked_id"), F.col("page").alias("marked_page"), "common_lines")
    packed = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("marked_id")) & (F.xxhash64("doc.text") == F.col("marked_page"))
    joined = packed.join(marks, same, how)
    left = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains("common_lines", line_key(x)))
    text = F.when(F.col("common_lines").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    joined = joined.select("doc", text.alias("cleaned"))
    doc = {c: F.col("doc").getField(c) for c in docs.columns} | {"text": F.col("cleaned")}
    if "n_chars" in doc:
        doc["n_chars"] = F.when(F.col("cleaned").eqNullSafe(F.col("doc.text")), doc["n_chars"]).otherwise(
            F.length("cleaned").cast(docs.schema["n_chars"].dataType)
        )
    return joined.select(*[v.alias(c) for c, v in doc.items()])
