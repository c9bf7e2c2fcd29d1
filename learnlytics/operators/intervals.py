"""Unions of closed integer intervals per key, computed with window functions.

* ``merge_intervals``: gaps and islands.  Sorted by start, a row opens a new
  island when it starts after every earlier end; touching intervals merge.
* ``newly_covered``: for rows taken in a given order within a key, the
  length of each interval not covered by earlier rows.  In start order the
  earlier rows cover, right of ``start``, exactly ``[start, max(end))``, so a
  running maximum gives the answer without comparing pairs of rows.

Both have a bucketed form for keys too large for one task: intervals are
cut by the position of their start into fixed-width buckets, each bucket is
processed on its own, and only a small per-bucket summary (the largest end,
or the merged islands) crosses buckets, so a hot key spreads over as many
tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_BEFORE = (Window.unboundedPreceding, -1)
_UPTO = (Window.unboundedPreceding, Window.currentRow)


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str = "s", end: str = "e") -> DataFrame:
    """Merged islands ``(keys, start, end)`` of the intervals in ``df``."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(*_BEFORE))
    opens = F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0)
    islands = df.select(*keys, start, end, opens.alias("_open"))
    islands = islands.withColumn("_island", F.sum("_open").over(w.rowsBetween(*_UPTO)))
    return islands.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


def newly_covered(df: DataFrame, keys: Sequence[str], order: Sequence[Column], start: str, end: str, out: str) -> DataFrame:
    """Add ``out``: seconds of [start, end] not covered by rows earlier in ``order``.

    ``order`` must begin with ``start`` ascending.
    """
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*_BEFORE)
    reach = F.max(end).over(w)
    from_point = F.greatest(F.col(start), F.coalesce(reach, F.col(start)))
    return df.withColumn(out, F.greatest(F.lit(0).cast("bigint"), (F.col(end) - from_point).cast("bigint")))


def newly_covered_beside(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[Column], start: str, end: str, keep: Sequence[str], out: str
) -> DataFrame:
    """``newly_covered`` that also leaves out the ranges in ``stored``; returns keys, ``keep`` and ``out``.

    ``stored`` has disjoint ranges (keys, s, e). The part of an interval that
    earlier rows leave free is one stretch, and what the stored ranges cover of it
    is the difference between two points: how much they cover below its end and
    below its start. Points and ranges are put in one order, so each point finds the
    last range before it without a join. Keys may be NULL.
    """
    keys, keep = list(keys), list(keep)
    w = Window.partitionBy(*keys).orderBy(*order)
    reach = F.coalesce(F.max(end).over(w.rowsBetween(*_BEFORE)), F.col(start))
    free = F.least(F.col(end), F.greatest(F.col(start), reach))
    rows = df.select(*keys, *keep, F.row_number().over(w).alias("_row"), free.alias("_from"), F.col(end).alias("_to"))
    ends = F.array(F.struct(F.col("_from").alias("_at"), F.lit(-1).alias("_sign")), F.struct(F.col("_to").alias("_at"), F.lit(1).alias("_sign")))
    points = rows.select(*keys, *keep, "_row", (F.col("_to") - F.col("_from")).alias("_free"), F.inline(ends))
    below = F.coalesce(F.sum(F.col("e") - F.col("s")).over(Window.partitionBy(*keys).orderBy("s").rowsBetween(*_BEFORE)), F.lit(0))
    ranges = stored.select(*keys, F.col("s").alias("_at"), F.struct("s", "e", below.alias("below")).alias("_range"))
    both = points.unionByName(ranges, allowMissingColumns=True)
    upto = Window.partitionBy(*keys).orderBy("_at", F.col("_range").isNull()).rowsBetween(*_UPTO)
    last = F.last("_range", ignorenulls=True).over(upto)
    both = both.select("*", last.alias("_last")).where("_sign is not null")
    covered = F.coalesce(F.col("_last.below") + F.least(F.col("_at"), F.col("_last.e")) - F.col("_last.s"), F.lit(0))
    found = both.groupBy(*keys, *keep, "_row", "_free").agg(F.sum(F.col("_sign") * covered).alias("_old"))
    return found.select(*keys, *keep, (F.col("_free") - F.col("_old")).cast("bigint").alias(out))


def merge_intervals_bucketed(
    df: DataFrame, keys: Sequence[str], start: str = "s", end: str = "e", width: int = 600
) -> DataFrame:
    """``merge_intervals`` in two stages: islands per start bucket, then per key."""
    keys = list(keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(start) / width))
    local = merge_intervals(bucketed.select(*keys, "_bucket", start, end), [*keys, "_bucket"], start, end)
    return merge_intervals(local.select(*keys, start, end), keys, start, end)


def newly_covered_bucketed(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], start: str, end: str, out: str, width: int = 600
) -> DataFrame:
    """``newly_covered`` with each key split into start buckets.

    The running maximum end entering a bucket is the largest end of all
    earlier buckets of the key, found on the per-bucket maxima.
    """
    keys = list(keys)
    bucketed = df.withColumn("_bucket", F.floor(F.col(start) / width))
    tops = bucketed.groupBy(*keys, "_bucket").agg(F.max(end).alias("_top"))
    carry_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*_BEFORE)
    carried = tops.select(*keys, "_bucket", F.max("_top").over(carry_w).alias("_carry"))
    joined = bucketed.join(carried, [*keys, "_bucket"], "left")
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(*_BEFORE)
    reach = F.greatest(F.max(end).over(w), F.col("_carry"))
    from_point = F.greatest(F.col(start), F.coalesce(reach, F.col(start)))
    fresh = F.greatest(F.lit(0).cast("bigint"), (F.col(end) - from_point).cast("bigint"))
    return joined.withColumn(out, fresh).drop("_bucket", "_carry")
