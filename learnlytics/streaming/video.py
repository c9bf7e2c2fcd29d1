"""Video topic: watch time totals per attribute, and per user video the
union of watched ranges, newly covered seconds and effective time.

The per-video job keeps merged ranges and totals per key in a stored table,
which each batch is merged into with window functions: each play counts once,
and a play's new seconds exclude both the stored ranges and earlier plays of
the batch.  ``video_state`` is the same computation over a whole feed, which
the stream is checked against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.numbers import idiv
from learnlytics.operators.intervals import merge_intervals_bucketed, newly_covered_beside, newly_covered_bucketed
from learnlytics.session import run_folder
from learnlytics.sources.tables import table_path
from learnlytics.streaming.feeds import read_feed_stream
from learnlytics.streaming.parsing import parse_video
from learnlytics.streaming.runner import JobPaths, run_until_drained, serving_table, start
from learnlytics.streaming.snapshots import merge_sink, upsert_sink

KEYS = ["uid", "cwareid", "videoid"]
PLAY_ORDER = ["ps", "pe", "ts", "te", "msg_id"]

RANGE = T.StructType([T.StructField("s", T.LongType()), T.StructField("e", T.LongType())])
STATE_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("cwareid", T.LongType()),
        T.StructField("videoid", T.LongType()),
        T.StructField("ranges", T.ArrayType(RANGE)),
        T.StructField("totaltime", T.LongType()),
        T.StructField("effecttime", T.LongType()),
        T.StructField("completetime", T.LongType()),
    ]
)

# attribute totals: output key column -> play field
ATTRIBUTES = {
    "chapterid": "chapterid",
    "cwareid": "cwareid",
    "edutypeid": "edutypeid",
    "sourcetype_learn": "sourceType",
    "subjectid": "subjectid",
}


def _ranges_text(ranges: F.Column) -> F.Column:
    return F.array_join(F.transform(ranges, lambda r: F.concat(r["s"].cast("string"), F.lit("-"), r["e"].cast("string"))), ",")


def attribute_totals(feed: DataFrame, key: str) -> DataFrame:
    return play_totals(parse_video(feed), key)


def play_totals(plays: DataFrame, key: str) -> DataFrame:
    return plays.groupBy(F.col(ATTRIBUTES[key]).alias(key)).agg(F.sum("wall").cast("bigint").alias("totaltime"))


def attribute_schema(key: str) -> T.StructType:
    kind = T.StringType() if key == "sourcetype_learn" else T.LongType()
    return T.StructType([T.StructField(key, kind), T.StructField("totaltime", T.LongType())])


def _ranges_per_key(merged: DataFrame) -> DataFrame:
    return merged.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("s", "e"))).alias("ranges"))


def video_state(plays: DataFrame) -> DataFrame:
    """Whole-feed state per key from plays alone (what the stream is checked against).

    Window work is split by start bucket, so one heavily watched video does
    not land on a single task.
    """
    totals = plays.groupBy(*KEYS).agg(F.sum("wall").cast("bigint").alias("totaltime"))
    valid = plays.where(F.col("pe") > F.col("ps"))
    fresh = newly_covered_bucketed(valid, KEYS, [F.col(c) for c in PLAY_ORDER], "ps", "pe", "new")
    effect = fresh.groupBy(*KEYS).agg(
        F.sum(idiv(F.col("wall") * F.col("new"), F.col("pe") - F.col("ps"))).cast("bigint").alias("effecttime")
    )
    merged = merge_intervals_bucketed(valid.select(*KEYS, F.col("ps").alias("s"), F.col("pe").alias("e")), KEYS)
    ranges = _ranges_per_key(merged)
    out = totals.join(effect, KEYS, "left").join(ranges, KEYS, "left")
    return _finish(out)


def _finish(state: DataFrame) -> DataFrame:
    ranges = F.coalesce(F.col("ranges"), F.array().cast(T.ArrayType(RANGE)))
    complete = F.aggregate(ranges, F.lit(0).cast("bigint"), lambda acc, r: acc + (r["e"] - r["s"]))
    return state.select(
        *KEYS, ranges.alias("ranges"),
        F.coalesce("totaltime", F.lit(0)).cast("bigint").alias("totaltime"),
        F.coalesce("effecttime", F.lit(0)).cast("bigint").alias("effecttime"),
        complete.cast("bigint").alias("completetime"),
    )


def add_plays(stored: DataFrame, plays: DataFrame) -> DataFrame:
    """The stored state of some keys with further plays added, and the state of new keys.

    A play counts for its seconds that neither the stored ranges nor earlier plays
    cover. Everything is an aggregate or a window over the keys, so missing ids
    form keys of their own. A play without a readable range covers nothing, one
    without readable times adds nothing.
    """
    plays = plays.withColumn("wall", F.coalesce("wall", F.lit(0).cast("bigint")))
    valid = plays.where(F.col("pe") > F.col("ps")).withColumn("length", F.col("pe") - F.col("ps"))
    old = stored.select(*KEYS, F.inline("ranges"))
    fresh = newly_covered_beside(valid, old, KEYS, [F.col(c) for c in PLAY_ORDER], "ps", "pe", ["wall", "length"], "new")
    effect = F.sum(idiv(F.col("wall") * F.col("new"), F.col("length"))).alias("effecttime")
    merged = _ranges_per_key(merge_intervals_bucketed(old.union(valid.select(*KEYS, "ps", "pe")), KEYS))
    parts = [stored.select(*KEYS, "totaltime", "effecttime"), plays.groupBy(*KEYS).agg(F.sum("wall").alias("totaltime")), fresh.groupBy(*KEYS).agg(effect), merged]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in ("totaltime", "effecttime")]
    return _finish(rows.groupBy(*KEYS).agg(F.first("ranges", ignorenulls=True).alias("ranges"), *sums))


def interval_view(state: DataFrame) -> DataFrame:
    return state.select(*KEYS, _ranges_text(F.col("ranges")).alias("play_interval"))


def detail_view(state: DataFrame) -> DataFrame:
    return state.select(*KEYS, "totaltime", "effecttime", "completetime")


def start_video_state(spark: SparkSession, source: str, paths: JobPaths, **kw):
    frame = parse_video(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)))
    return start(frame, merge_sink(paths.table, KEYS, STATE_SCHEMA, add_plays), paths, "append", **kw)


def start_attribute(spark: SparkSession, source: str, key: str, paths: JobPaths, **kw):
    frame = attribute_totals(read_feed_stream(spark, source, kw.pop("max_files_per_trigger", None)), key)
    schema = attribute_schema(key)
    return start(frame, upsert_sink(paths.table, [key], schema), paths, "update", **kw), schema


def _drained_state(spark: SparkSession, base: str, name: str) -> DataFrame:
    paths = JobPaths(run_folder(spark, name))
    run_until_drained(start_video_state(spark, table_path(base, "video_feed"), paths))
    return serving_table(spark, paths, STATE_SCHEMA, KEYS)


def video_interval_merge(spark: SparkSession, base: str) -> DataFrame:
    return interval_view(_drained_state(spark, base, "video_interval_merge"))


def video_learn_detail(spark: SparkSession, base: str) -> DataFrame:
    return detail_view(_drained_state(spark, base, "video_learn_detail"))


def _attribute_job(key: str, name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        paths = JobPaths(run_folder(spark, name))
        query, schema = start_attribute(spark, table_path(base, "video_feed"), key, paths)
        run_until_drained(query)
        return serving_table(spark, paths, schema, [key])

    job.__name__ = name
    job.__doc__ = f"Running total watch time per {key}."
    return job


chapter_learn_detail = _attribute_job("chapterid", "chapter_learn_detail")
cwareid_learn_detail = _attribute_job("cwareid", "cwareid_learn_detail")
edutype_learn_detail = _attribute_job("edutypeid", "edutype_learn_detail")
sourcetype_learn_detail = _attribute_job("sourcetype_learn", "sourcetype_learn_detail")
subject_learn_detail = _attribute_job("subjectid", "subject_learn_detail")
