"""Bounded samples of labelled rows for fitting small models, and fixed folds by document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 20


def fold(key: str, parts: int) -> Column:
    """crc32 of the key as text modulo ``parts``; -1 for a missing key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(-1))


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label value, or all where there are fewer.

    Rows are chosen by a hash of their key, so a rerun takes the same ones. The
    label must have few distinct values.
    """
    shares = F.lit(0)
    for value, count in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        shares = F.when(F.col(label) == F.lit(value), int(min(1.0, most / count) * STEPS)).otherwise(shares)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) < shares)
