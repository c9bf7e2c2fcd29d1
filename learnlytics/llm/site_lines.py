"""Line dedup by site-relative frequency.

Documents are grouped by host. The pages of a host that hold a line are divided
by all pages of that host; lines above ``ratio`` are boilerplate and are
dropped from every page of the host. A line must also stand on ``min_pages``
pages, as a share means little on a tiny site.

Defined cases: a null text stays null and is no page; an empty text stays; a
null source is a host of its own; copies and near copies of a page count as one page; a
page made of boilerplate alone becomes an empty text; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm.lines import document_lines, drop_lines, frequent_lines, mark_lines
from learnlytics.sources.tables import read_table

RATIO = 0.01
MIN_PAGES = 10


def boilerplate_lines(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Lines above the ratio: host, line, pages, host_pages."""
    return frequent_lines(docs, document_lines(docs), ratio, min_pages)


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The documents without boilerplate lines; columns as given."""
    lines = document_lines(docs)
    return drop_lines(docs, mark_lines(lines, frequent_lines(docs, lines, ratio, min_pages)))


def site_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their boilerplate lines dropped."""
    return drop_boilerplate(read_table(spark, base, "documents"))
