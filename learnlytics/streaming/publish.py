"""Publishing stored lines to topics, one unkeyed message per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import run_folder
from learnlytics.sources.tables import read_table
from learnlytics.streaming.feeds import TOPICS


def topic_messages(feed: DataFrame, topic: str) -> DataFrame:
    """Kafka-shaped rows: the topic, a NULL key and the line unchanged."""
    return feed.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), F.col("value"))


def publish(messages: DataFrame, servers: str) -> None:
    """Write ``topic, key, value`` rows to Kafka (needs the Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def publish_topic_replay(spark: SparkSession, base: str, servers: str | None = None) -> DataFrame:
    """Publish the messages of all four feeds and return them.

    Without ``servers``, each topic is written as a folder of the job's shared
    folder, and what is returned is read back from there.
    """
    frames = [topic_messages(read_table(spark, base, feed), topic) for feed, topic in TOPICS.items()]
    messages = frames[0]
    for frame in frames[1:]:
        messages = messages.unionByName(frame)
    if servers:
        publish(messages, servers)
        return messages
    path = run_folder(spark, "topics")
    messages.write.partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select("topic", "key", "value")
