"""Topic feeds: a file landing folder in tests, Kafka in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("kpartition", T.IntegerType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Topic names of the four feeds.
TOPICS = {
    "register_feed": "register_topic",
    "quiz_feed": "qz_log",
    "page_feed": "page_topic",
    "video_feed": "course_learn",
}


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``; file streams accept a single file only as a glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a feed (a file or a landing folder).

    A streaming DataFrame with the feed's columns, such as ``read_kafka_topic``
    gives, is taken as it is.
    """
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The same columns from a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").alias("kpartition"),
        F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("value"),
    )
