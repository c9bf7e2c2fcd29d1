"""Per-group lists rendered as text, built without collecting raw rows.

Repeats are first counted per (group, value) with a combining aggregate,
so a group's list holds one entry per distinct value however many rows
repeat it; the text is then rebuilt in numeric order with repeats restored.
NULL group keys form groups of their own; NULL values are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sorted_values(df: DataFrame, keys: Sequence[str], value: str, out: str, sep: str = ",") -> DataFrame:
    """One row per group: ``value`` ascending, repeats kept, joined by ``sep``."""
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(value, "_n"))).alias("_vals"))
    repeated = F.flatten(
        F.transform("_vals", lambda v: F.array_repeat(v[value].cast("string"), v["_n"].cast("int")))
    )
    return grouped.select(*keys, F.array_join(repeated, sep).alias(out))
