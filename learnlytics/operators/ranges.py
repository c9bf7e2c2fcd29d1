"""Lookup of a number in a table of disjoint inclusive ranges.

A bare ``between`` join is a nested loop.  Ranges are instead cut into
fixed-width bins (the high bits of the number), which turns the lookup into
an equi-join on the bin plus a ``between`` check; a number meets only the
ranges that share its bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_BITS = 16


def range_bins(ranges: DataFrame, start: str, end: str, bin_bits: int = BIN_BITS) -> DataFrame:
    first = F.shiftright(F.col(start), bin_bits)
    last = F.shiftright(F.col(end), bin_bits)
    return ranges.withColumn("_bin", F.explode(F.sequence(first, last)))


def lookup_range(
    df: DataFrame, number: str, ranges: DataFrame, start: str, end: str, payload: Sequence[str], bin_bits: int = BIN_BITS
) -> DataFrame:
    """Left-join each row of ``df`` to the range holding ``number`` (NULL payload if none)."""
    bins = range_bins(ranges.select(start, end, *payload), start, end, bin_bits)
    bins = bins.select(F.col("_bin").alias("_rbin"), F.col(start).alias("_rs"), F.col(end).alias("_re"), *payload)
    keyed = df.withColumn("_bin", F.shiftright(F.col(number), bin_bits))
    cond = (keyed["_bin"] == bins["_rbin"]) & (keyed[number] >= bins["_rs"]) & (keyed[number] <= bins["_re"])
    return keyed.join(bins, cond, "left").drop("_bin", "_rbin", "_rs", "_re")
