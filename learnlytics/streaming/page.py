"""Page topic: transition counts, the page funnel, clicks per province and
the busiest provinces, all over running state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from learnlytics.functions.ipv4 import ipv4_to_long
from learnlytics.functions.numbers import whole_percent
from learnlytics.operators.ranges import lookup_range
from learnlytics.session import run_folder
from learnlytics.sources.tables import read_table, table_path
from learnlytics.streaming.feeds import read_feed_stream
from learnlytics.streaming.parsing import page_objects, parse_page
from learnlytics.functions import fields
from learnlytics.streaming.runner import JobPaths, run_until_drained, serving_table, start
from learnlytics.streaming.snapshots import upsert_sink, write_version

FUNNEL_STEPS = ("1", "2", "3")
UNKNOWN = "unknown"
TRANSITION = ["last_page_id", "page_id", "next_page_id"]

JUMP_SCHEMA = T.StructType(
    [*[T.StructField(c, T.StringType()) for c in TRANSITION], T.StructField("num", T.LongType())]
)
FUNNEL_SCHEMA = T.StructType(
    [T.StructField("page_id", T.StringType()), T.StructField("num", T.LongType()), T.StructField("jump_rate", T.StringType())]
)
PROVINCE_SCHEMA = T.StructType([T.StructField("province", T.StringType()), T.StructField("num", T.LongType())])


def with_province(df: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``province``: third '|' field of the range holding the IPv4 address, else 'unknown'."""
    numbered = df.withColumn("_ip", ipv4_to_long(F.col(ip_col)))
    regions = ranges.select("ip_start", "ip_end", F.get(F.split("region", r"\|"), F.lit(2)).alias("_province"))
    found = lookup_range(numbered, "_ip", regions, "ip_start", "ip_end", ["_province"])
    return found.withColumn("province", F.coalesce(F.col("_province"), F.lit(UNKNOWN))).drop("_ip", "_province")


def event_counts(events: DataFrame, *keys: str) -> DataFrame:
    """Number of parsed page events per key."""
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("num"))


def jump_counts(feed: DataFrame) -> DataFrame:
    return event_counts(parse_page(feed), *TRANSITION)


def page_counts(feed: DataFrame) -> DataFrame:
    return event_counts(parse_page(feed), "page_id")


def funnel(counts: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Step pages with their counts and conversion from the step before.

    The counts are aggregated, not joined: a join may skip partitions without a
    step page, and a stream's totals must be read whole for its state to be stored.
    """
    pairs = F.collect_list(F.struct("page_id", "num"))
    found = counts.where(F.col("page_id").isin(*steps)).agg(F.map_from_entries(pairs).alias("_found"))
    pages = F.array(*[F.lit(s) for s in steps]).cast("array<string>")
    listed = found.select("_found", F.posexplode(pages).alias("step", "page_id"))
    placed = listed.withColumn("num", F.coalesce(F.try_element_at("_found", F.col("page_id")), F.lit(0)).cast("bigint"))
    prev = F.lag("num").over(Window.orderBy("step"))
    rate = F.when(F.col("step") == 0, F.lit("100%")).otherwise(whole_percent(F.col("num"), prev))
    return placed.select("page_id", "num", rate.alias("jump_rate"))


def province_counts(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    return event_counts(with_province(parse_page(feed), ranges), "province")


def top_provinces(counts: DataFrame, n: int = 3) -> DataFrame:
    return counts.orderBy(F.col("num").desc(), F.col("province").asc()).limit(n)


def page_provinces(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each page message that is a JSON object, with the province of its IP."""
    objs = page_objects(feed).select("msg_id", fields.raw("uid").alias("uid"), fields.raw("ip").alias("ip"))
    return with_province(objs, ranges).select("msg_id", "uid", "ip", "province")


# ------------------------------------------------------------------ streams


def _derived_sink(root: str, derive):
    """foreachBatch over complete-mode totals: store ``derive(totals)`` whole."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(derive(batch), root, batch_id)

    return sink


def start_jumps(spark: SparkSession, source: str, paths: JobPaths, **kw):
    frame = jump_counts(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)))
    return start(frame, upsert_sink(paths.table, TRANSITION, JUMP_SCHEMA), paths, "update", **kw)


def start_funnel(spark: SparkSession, source: str, paths: JobPaths, steps: Sequence[str] = FUNNEL_STEPS, **kw):
    frame = page_counts(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)))
    return start(frame, _derived_sink(paths.table, lambda c: funnel(c, steps)), paths, "complete", **kw)


def start_provinces(spark: SparkSession, source: str, ranges: DataFrame, paths: JobPaths, **kw):
    frame = province_counts(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)), ranges)
    return start(frame, upsert_sink(paths.table, ["province"], PROVINCE_SCHEMA), paths, "update", **kw)


def start_top3(spark: SparkSession, source: str, ranges: DataFrame, paths: JobPaths, **kw):
    frame = province_counts(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)), ranges)
    return start(frame, _derived_sink(paths.table, top_provinces), paths, "complete", **kw)


def page_jump_count(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "page_jump_count"))
    run_until_drained(start_jumps(spark, table_path(base, "page_feed"), paths))
    return serving_table(spark, paths, JUMP_SCHEMA, TRANSITION)


def page_conversion_rate(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "page_conversion_rate"))
    run_until_drained(start_funnel(spark, table_path(base, "page_feed"), paths))
    return serving_table(spark, paths, FUNNEL_SCHEMA)


def province_click_count(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "province_click_count"))
    ranges = read_table(spark, base, "ip_ranges")
    run_until_drained(start_provinces(spark, table_path(base, "page_feed"), ranges, paths))
    return serving_table(spark, paths, PROVINCE_SCHEMA, ["province"])


def province_top3(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "province_top3"))
    ranges = read_table(spark, base, "ip_ranges")
    run_until_drained(start_top3(spark, table_path(base, "page_feed"), ranges, paths))
    return serving_table(spark, paths, PROVINCE_SCHEMA)


def page_ip_province(spark: SparkSession, base: str) -> DataFrame:
    return page_provinces(read_table(spark, base, "page_feed"), read_table(spark, base, "ip_ranges"))
