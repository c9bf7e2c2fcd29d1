"""Registration topic: sliding one-minute counts and all-time totals per platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.session import run_folder
from learnlytics.sources.tables import table_path
from learnlytics.streaming.feeds import read_feed_stream
from learnlytics.streaming.parsing import parse_register
from learnlytics.streaming.runner import JobPaths, run_until_drained, serving_table, start
from learnlytics.streaming.snapshots import replace_sink, upsert_sink

WINDOW = "60 seconds"
SLIDE = "6 seconds"
DEFAULT_LATENESS = None  # every message counts, however late

SLIDING_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("platform", T.StringType()),
        T.StructField("num", T.LongType()),
    ]
)
TOTAL_SCHEMA = T.StructType([T.StructField("platform", T.StringType()), T.StructField("num", T.LongType())])


def sliding_counts(feed: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Registrations per platform in 60 s windows starting every 6 s, on event time."""
    rows = parse_register(feed).where(F.col("event_time").isNotNull())
    if lateness and feed.isStreaming:
        rows = rows.withWatermark("event_time", lateness)
    return window_counts(rows)


def window_counts(rows: DataFrame) -> DataFrame:
    """``sliding_counts`` of parsed registrations."""
    counted = rows.groupBy(F.window("event_time", WINDOW, SLIDE).alias("w"), "platform").agg(F.count(F.lit(1)).alias("num"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "platform", "num"
    )


def running_totals(feed: DataFrame) -> DataFrame:
    """All-time registrations per platform, whatever the time field holds."""
    return parse_register(feed).groupBy("platform").agg(F.count(F.lit(1)).alias("num"))


def start_sliding(spark: SparkSession, source: str, paths: JobPaths, lateness: str | None = DEFAULT_LATENESS, **kw):
    frame = sliding_counts(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)), lateness)
    sink = upsert_sink(paths.table, ["window_start", "platform"], SLIDING_SCHEMA)
    return start(frame, sink, paths, "update", **kw)


def start_totals(spark: SparkSession, source: str, paths: JobPaths, **kw):
    frame = running_totals(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)))
    return start(frame, replace_sink(paths.table), paths, "complete", **kw)


def register_sliding_count(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "register_sliding_count"))
    run_until_drained(start_sliding(spark, table_path(base, "register_feed"), paths))
    return serving_table(spark, paths, SLIDING_SCHEMA, ["window_start", "platform"])


def register_running_total(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "register_running_total"))
    run_until_drained(start_totals(spark, table_path(base, "register_feed"), paths))
    return serving_table(spark, paths, TOTAL_SCHEMA)
