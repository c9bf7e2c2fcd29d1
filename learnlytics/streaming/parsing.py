"""Parsers of the four topic formats; they work on batch and stream frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions import fields
from learnlytics.functions.codes import platform_name
from learnlytics.functions.numbers import wall_seconds
from learnlytics.functions.text import datetime_utc
from learnlytics.sources.json_logs import objects

_INTEGER = r"^-?[0-9]+$"


def tab_fields(value: Column) -> Column:
    """Tab-separated fields after dropping trailing tabs (empty inner fields kept)."""
    return F.split(F.regexp_replace(value, r"\t+$", ""), "\t", -1)


def parse_register(feed: DataFrame) -> DataFrame:
    """uid, platform and event time of well-formed registration lines."""
    parts = tab_fields(F.col("value"))
    rows = feed.select("msg_id", "arrival", parts.alias("_p")).where(F.size("_p") == 3)
    return rows.select(
        "msg_id", "arrival",
        F.col("_p")[0].alias("uid"),
        platform_name(F.col("_p")[1]).alias("platform"),
        datetime_utc(F.col("_p")[2]).alias("event_time"),
    )


def parse_quiz(feed: DataFrame) -> DataFrame:
    """Answers with six fields whose four ids are decimal integers."""
    parts = tab_fields(F.col("value"))
    rows = feed.select("msg_id", parts.alias("_p")).where(F.size("_p") == 6)
    ids = ["userid", "courseid", "pointid", "questionid"]
    for i, _ in enumerate(ids):
        rows = rows.where(F.col("_p")[i].rlike(_INTEGER))
    return rows.select(
        "msg_id",
        *[F.col("_p")[i].try_cast("bigint").alias(name) for i, name in enumerate(ids)],
        F.col("_p")[4].alias("istrue"),
        F.col("_p")[5].alias("createtime"),
    ).where(F.col("userid").isNotNull() & F.col("courseid").isNotNull() & F.col("pointid").isNotNull() & F.col("questionid").isNotNull())


PAGE_KEYS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]


def page_objects(feed: DataFrame) -> DataFrame:
    """Page messages that are one JSON object, with the parsed fields."""
    return objects(feed, "value", ("msg_id",))


def parse_page(feed: DataFrame) -> DataFrame:
    """Page events with absent keys as '' and all three page ids non-empty."""
    objs = page_objects(feed)
    rows = objs.select("msg_id", *[F.coalesce(fields.raw(k), F.lit("")).alias(k) for k in PAGE_KEYS])
    return rows.where((F.col("last_page_id") != "") & (F.col("page_id") != "") & (F.col("next_page_id") != ""))


VIDEO_INTS = ["uid", "cwareid", "videoid", "chapterid", "edutypeid", "subjectid", "speed", "ts", "te", "ps", "pe"]


def parse_video(feed: DataFrame) -> DataFrame:
    """Plays: integer fields with a missing key as 0, and whole wall seconds."""
    objs = objects(feed, "value", ("msg_id",))
    rows = objs.select(
        "msg_id",
        *[fields.integer(k).alias(k) for k in VIDEO_INTS],
        fields.text("sourceType").alias("sourceType"),
    )
    return rows.withColumn("wall", wall_seconds(F.col("ts"), F.col("te")))


PLAY_INTS = ["uid", "cwareid", "videoid", "ts", "te", "ps", "pe"]


def whole_plays(feed: DataFrame) -> DataFrame:
    """Plays whose ids and times are all integers, quoted or not; a missing key is 0, anything else drops the message."""
    objs = objects(feed, "value", ("msg_id", "arrival"))
    value = lambda k: F.when(fields.raw(k).rlike(r"\A-?[0-9]+\z"), fields.raw(k).try_cast("bigint"))
    ints = [F.when(fields.present(k), value(k)).otherwise(F.lit(0).cast("bigint")).alias(k) for k in PLAY_INTS]
    return objs.select("msg_id", "arrival", *ints).dropna(subset=PLAY_INTS)
