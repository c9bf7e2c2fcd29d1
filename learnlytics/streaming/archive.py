"""Raw archive of the four topics: one folder per topic and arrival day,
compressed text, append only. Values read back verbatim; line breaks within a
message are escaped in the files.

The file sink records committed files in its own log, so a restarted job
resumes from the checkpoint without losing or repeating messages, and no
written file is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlytics.functions.text import utc_day
from learnlytics.session import run_folder
from learnlytics.sources.tables import table_path
from learnlytics.streaming.feeds import TOPICS, read_feed_stream
from learnlytics.streaming.runner import JobPaths, run_until_drained


def escape_breaks(value: Column) -> Column:
    """Line breaks and backslashes as two characters, so that a message is one line."""
    for plain, marked in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(marked))
    return value


def restore_breaks(line: Column) -> Column:
    """The message that ``escape_breaks`` made a line of."""
    parts = F.split(line, r"\\\\")  # pairs of backslashes
    parts = F.transform(parts, lambda x: F.replace(F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(parts, "\\")


def tag_topic(feed: DataFrame, topic: str) -> DataFrame:
    """Keep only what the archive stores: topic, arrival day (UTC) and the value."""
    return feed.select(
        F.lit(topic).alias("topic"),
        utc_day(F.col("arrival")).alias("dt"),
        escape_breaks(F.col("value")).alias("value"),
    )


def start_archive(
    spark: SparkSession, sources: dict[str, str], paths: JobPaths, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """``sources`` maps topic name to feed path; all feeds land in one archive."""
    frames = [tag_topic(read_feed_stream(spark, path, max_files_per_trigger), topic) for topic, path in sources.items()]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    writer = (
        union.writeStream.format("text")
        .outputMode("append")
        .partitionBy("topic", "dt")
        .option("compression", "snappy")
        .option("path", paths.table)
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="3 seconds")
    return writer.start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages with their topic and day (day kept as text)."""
    lines = spark.read.schema("value string, topic string, dt string").text(path)
    return lines.select("topic", "dt", restore_breaks(F.col("value")).alias("value"))


def feed_sources(base: str) -> dict[str, str]:
    return {topic: table_path(base, feed) for feed, topic in TOPICS.items()}


def raw_log_archive(spark: SparkSession, base: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, "raw_log_archive"))
    run_until_drained(start_archive(spark, feed_sources(base), paths))
    return read_archive(spark, paths.table)
