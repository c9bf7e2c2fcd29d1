"""How many learners watch each part of a video: where they drop out and what they replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from learnlytics.operators.intervals import merge_intervals
from learnlytics.sources.tables import read_table
from learnlytics.streaming.parsing import whole_plays

VIDEO = ["cwareid", "videoid"]


def _changes(ranges: DataFrame, name: str, weight: str) -> DataFrame:
    """By how much ``name`` rises or falls at each position where ranges begin or end."""
    ends = F.array(F.struct(F.col("ps").alias("from_second"), F.col(weight).alias(name)), F.struct(F.col("pe").alias("from_second"), (-F.col(weight)).alias(name)))
    return ranges.select(*VIDEO, F.inline(ends))


def audience_curve(plays: DataFrame) -> DataFrame:
    """Stretches of each video in which the numbers of plays and of distinct viewers stay the same.

    A play covers its video from ``ps`` up to but not including ``pe``; one that ends
    where it starts, or before, covers nothing. A viewer's overlapping plays are first
    merged, so viewers are counted by sums like plays. The running sums go over the
    positions of a video, of which there are at most as many as it has seconds, so a
    video that everybody watches is no larger than others by then.
    """
    ranges = plays.where("pe > ps").groupBy("uid", *VIDEO, "ps", "pe").agg(F.count("*").alias("copies"))
    viewed = merge_intervals(ranges, ["uid", *VIDEO], "ps", "pe").withColumn("one", F.lit(1).cast("long"))
    changes = _changes(ranges, "plays", "copies").unionByName(_changes(viewed, "viewers", "one"), allowMissingColumns=True)
    steps = changes.groupBy(*VIDEO, "from_second").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("viewers", "plays")])
    order = Window.partitionBy(*VIDEO).orderBy("from_second")
    curve = steps.where("viewers != 0 or plays != 0").select(
        *VIDEO, "from_second", F.lead("from_second").over(order).alias("to_second"), *[F.sum(c).over(order).alias(c) for c in ("viewers", "plays")]
    )
    return curve.where("plays > 0")


def video_audience_curve(spark: SparkSession, base: str) -> DataFrame:
    """The audience of each part of every video, redelivered messages counted as plays."""
    return audience_curve(whole_plays(read_table(spark, base, "video_feed")))
