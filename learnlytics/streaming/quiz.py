"""Quiz topic: per user, course and knowledge point, the questions answered
and the mastery figures, and each user's questions still to be corrected,
kept as running state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.session import run_folder
from learnlytics.sources.tables import table_path
from learnlytics.streaming.feeds import read_feed_stream
from learnlytics.streaming.parsing import parse_quiz
from learnlytics.streaming.runner import JobPaths, run_until_drained, serving_table, start
from learnlytics.streaming.snapshots import COMPACT_EVERY, upsert_sink

KEYS = ["userid", "courseid", "pointid"]
QUESTIONS_PER_POINT = 30

STATE_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("courseid", T.LongType()),
        T.StructField("pointid", T.LongType()),
        T.StructField("questions", T.ArrayType(T.LongType())),
        T.StructField("qz_sum", T.LongType()),
        T.StructField("qz_istrue", T.LongType()),
        T.StructField("createtime", T.StringType()),
        T.StructField("updatetime", T.StringType()),
    ]
)


def point_state(feed: DataFrame) -> DataFrame:
    """The running aggregate per key: distinct questions, attempts, correct answers, times."""
    return answer_totals(parse_quiz(feed))


def answer_totals(answers: DataFrame) -> DataFrame:
    """``point_state`` of parsed answers."""
    return answers.groupBy(*KEYS).agg(
        F.collect_set("questionid").alias("questions"),
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.min("createtime").alias("createtime"),
        F.max("createtime").alias("updatetime"),
    )


def history_view(state: DataFrame) -> DataFrame:
    return state.select(
        *KEYS,
        F.array_join(F.array_sort("questions"), ",").alias("questionids"),
        "createtime", "updatetime",
    )


def mastery_view(state: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT) -> DataFrame:
    qz_count = F.size("questions").cast("bigint")
    correct = F.col("qz_istrue").cast("double") / F.col("qz_sum").cast("double")
    return state.select(
        *KEYS, "qz_sum", qz_count.alias("qz_count"), "qz_istrue",
        correct.alias("correct_rate"),
        (qz_count.cast("double") / F.lit(float(questions_per_point)) * correct).alias("mastery_rate"),
        "createtime", "updatetime",
    )


def start_point_state(spark: SparkSession, source: str, paths: JobPaths, **kw):
    frame = point_state(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)))
    return start(frame, upsert_sink(paths.table, KEYS, STATE_SCHEMA), paths, "update", **kw)


def _drained_state(spark: SparkSession, base: str, name: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, name))
    run_until_drained(start_point_state(spark, table_path(base, "quiz_feed"), paths))
    return serving_table(spark, paths, STATE_SCHEMA, KEYS)


def qz_point_history(spark: SparkSession, base: str) -> DataFrame:
    return history_view(_drained_state(spark, base, "qz_point_history"))


def qz_point_mastery(spark: SparkSession, base: str) -> DataFrame:
    return mastery_view(_drained_state(spark, base, "qz_point_mastery"))


# ------------------------------------------------------ questions to correct

QUESTION_KEYS = [*KEYS, "questionid"]
QUESTION_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in [*QUESTION_KEYS, "attempts", "wrong_attempts"]]
    + [T.StructField("last_time", T.StringType()), T.StructField("wrong", T.BooleanType())]
)


def question_state(feed: DataFrame) -> DataFrame:
    """Per user and question: attempts, wrong ones, and whether the latest answer is wrong.

    Latest goes by ``createtime``, whatever the order of arrival.  If a right
    and a wrong answer share it, the question counts as wrong.
    """
    wrong = F.col("istrue") != "1"
    latest = F.max(F.struct("createtime", wrong.alias("wrong")))
    state = parse_quiz(feed).groupBy(*QUESTION_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(wrong).alias("wrong_attempts"), latest.alias("latest")
    )
    return state.select(
        *QUESTION_KEYS, "attempts", "wrong_attempts",
        F.col("latest.createtime").alias("last_time"), F.col("latest.wrong").alias("wrong"),
    )


def wrong_view(state: DataFrame) -> DataFrame:
    """The questions still to be corrected; one answered right since is gone."""
    return state.where("wrong").drop("wrong")


def start_wrong_questions(spark: SparkSession, source: str | DataFrame, paths: JobPaths, compact_every: int = COMPACT_EVERY, **kw):
    frame = question_state(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)))
    sink = upsert_sink(paths.table, QUESTION_KEYS, QUESTION_SCHEMA, compact_every, live=F.col("wrong"))
    return start(frame, sink, paths, "update", **kw)


def wrong_question_book(spark: SparkSession, base: str) -> DataFrame:
    """Each user's practice questions whose latest answer was wrong."""
    paths = JobPaths(run_folder(spark, "wrong_question_book"))
    run_until_drained(start_wrong_questions(spark, table_path(base, "quiz_feed"), paths))
    return wrong_view(serving_table(spark, paths, QUESTION_SCHEMA, QUESTION_KEYS))
