"""Slowly changing history (type 2) with cumulative amounts.

History rows hold, per key and start day, the cumulative amount, the level
of that day and a validity range ``[start_time, end_time)``; the open range
ends at ``9999-12-31``.  A merge recovers each stored day's own amount from
the running total, lets the incoming days replace stored days of the same
date, and recomputes running totals and range ends.  Loading days one at a
time, in any order, or twice, therefore gives the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN_END = "9999-12-31"


def _zero():
    return F.lit(0).cast("decimal(20,4)")


def history_to_days(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored history as one row per key and day with that day's own amount."""
    w = Window.partitionBy(*keys).orderBy("start_time")
    delta = F.col("paymoney") - F.coalesce(F.lag("paymoney").over(w), _zero())
    return history.select(*keys, "start_time", "vip_level", delta.cast("decimal(20,4)").alias("day_amount"))


def merge_history(history: DataFrame | None, days: DataFrame, keys: Sequence[str], loaded: str | None = None) -> DataFrame:
    """Merge daily rows (``paymoney`` = the day's amount) into ``history``.

    ``loaded`` (yyyyMMdd) is the day that ``days`` hold in full: its stored rows
    go first, so amounts withdrawn since do not stay.
    """
    keys = list(keys)
    incoming = days.select(
        *keys, "start_time", "vip_level",
        F.coalesce(F.col("paymoney").cast("decimal(20,4)"), _zero()).alias("day_amount"),
        F.lit(1).alias("_prio"),
    )
    if history is not None:
        stored = history_to_days(history, keys).withColumn("_prio", F.lit(0))
        if loaded is not None:
            stored = stored.where(F.translate("start_time", "-", "") != loaded)
        incoming = stored.unionByName(incoming)
    picked = incoming.groupBy(*keys, "start_time").agg(
        F.max_by(F.struct("day_amount", "vip_level"), "_prio").alias("_day")
    )
    w = Window.partitionBy(*keys).orderBy("start_time")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return picked.select(
        keys[0],
        F.sum(F.col("_day.day_amount")).over(running).cast("decimal(20,4)").alias("paymoney"),
        F.col("_day.vip_level").alias("vip_level"),
        "start_time",
        F.lead("start_time", 1, OPEN_END).over(w).alias("end_time"),
        *keys[1:],
    )
