"""Deterministic "first row" picks: the least row of a group.

The least row compares the given columns in order, NULL before any value,
which is Spark's ordering of structs.  ``min`` over a struct is an ordinary
aggregate, so it combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_struct(cols: Sequence[str]) -> Column:
    return F.min(F.struct(*[F.col(c) for c in cols]))


def least_rows(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the least row by ``cols`` (default: every column in order)."""
    cols = list(cols or df.columns)
    picked = df.groupBy(*keys).agg(least_struct(cols).alias("_least"))
    rest = [c for c in cols if c not in keys]
    return picked.select(*keys, *[F.col("_least")[c].alias(c) for c in rest])
