"""Figures about learners that draw on several sources: what to watch next, and who stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.text import datetime_utc
from learnlytics.operators.topn import top_n_rows
from learnlytics.sinks.writers import stage
from learnlytics.sources.tables import read_table
from learnlytics.streaming.parsing import parse_quiz, whole_plays

RECOMMENDED = 5
DAY = 86_400

# ------------------------------------------------------------ recommendations


def recommend(watched: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """Up to ``most`` coursewares per user that users with a similar history have watched.

    ``watched`` has uid and cwareid; repeats change nothing. The score of a
    courseware is the number of coursewares that its viewers share with the user,
    summed over these viewers. That is how often each courseware the user knows was
    watched together with it, so users are never compared with each other:
    coursewares are counted in pairs, and users with the same history are one row.
    """
    histories = watched.where("uid is not null and cwareid is not null").groupBy("uid").agg(F.array_sort(F.collect_set("cwareid")).alias("seen"))
    histories = stage(histories, "watched")
    kinds = stage(histories.groupBy("seen").agg(F.count("*").alias("users")), "watched")
    each = kinds.select("seen", "users", F.explode("seen").alias("known"))
    together = each.select("known", "users", F.explode("seen").alias("cwareid")).groupBy("known", "cwareid").agg(F.sum("users").alias("viewers"))
    together = stage(together, "watched_together")
    scores = each.select("seen", "known").join(together, "known").where(~F.array_contains("seen", F.col("cwareid")))
    scores = scores.groupBy("seen", "cwareid").agg(F.sum("viewers").alias("score"))
    best = top_n_rows(scores, ["seen"], [F.desc("score"), F.asc("cwareid")], most, "position")
    return histories.join(best, "seen").select("uid", "cwareid", "score", "position")


def courseware_recommendation(spark: SparkSession, base: str) -> DataFrame:
    """For each user, the coursewares to watch next."""
    plays = whole_plays(read_table(spark, base, "video_feed"))
    return recommend(plays.where("pe > ps").select("uid", "cwareid"))


# ------------------------------------------------------------------ retention


def week_of(days: Column) -> Column:
    """Number of the week, from Monday, that holds a day counted from 1970-01-01, a Thursday."""
    return F.floor((days + 3) / 7).cast("long")


def monday(week: Column) -> Column:
    return F.date_from_unix_date((week * 7 - 3).cast("int"))


def _text_week(time: str) -> Column:
    return week_of(F.unix_seconds(datetime_utc(F.col(time))) / DAY)


def active_weeks(answers: DataFrame, quiz_feed: DataFrame, video_feed: DataFrame) -> DataFrame:
    """Weeks in which users answered, practised or watched, as bits: uid, word (week / 64), bits."""
    times = answers.select(F.col("userid").alias("uid"), _text_week("lasttime").alias("week"))
    times = times.union(parse_quiz(quiz_feed).select("userid", _text_week("createtime")))
    times = times.union(whole_plays(video_feed).select("uid", week_of(F.col("ts") / (1000 * DAY))))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("week", F.lit(64)).cast("int"))
    times = times.where("week is not null").select("uid", F.floor(F.col("week") / 64).alias("word"), bit.alias("bit"))
    return times.groupBy("uid", "word").agg(F.bit_or("bit").alias("bits"))


def retention(members: DataFrame, weeks: DataFrame) -> DataFrame:
    """Members of each registration week and how many of them are active in it and in later weeks."""
    joined = members.groupBy("uid").agg(F.min(_text_week("register")).alias("cohort")).where("cohort is not null")
    joined = stage(joined, "cohorts")
    sizes = joined.groupBy("cohort").agg(F.count("*").alias("members"))
    set_bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("bits", i) == 1)
    active = joined.join(weeks, "uid").select("cohort", "word", F.explode(set_bits).alias("bit"))
    active = active.select("cohort", (F.col("word") * 64 + F.col("bit") - F.col("cohort")).alias("week_no")).where("week_no >= 0").groupBy("cohort", "week_no").agg(F.count("*").alias("active"))
    own = sizes.select("cohort", F.lit(0).cast("long").alias("week_no"), F.lit(0).cast("long").alias("active"))
    counts = active.union(own).groupBy("cohort", "week_no").agg(F.sum("active").alias("active"))
    return counts.join(sizes, "cohort").select(
        monday(F.col("cohort")).alias("cohort_week"), "week_no", "members", "active", (F.col("active") / F.col("members")).alias("retention")
    )


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each registration week's members who still learn in the weeks after."""
    weeks = active_weeks(*[read_table(spark, base, t) for t in ("paper_answers", "quiz_feed", "video_feed")])
    return retention(read_table(spark, base, "members"), weeks)
