"""Skew-proof counting: salted partial counts, then a sum per key.

The first stage groups by (key, salt), so a key holding a third of all rows
is counted by up to ``n`` reducers; the second stage adds at most ``n``
partial counts per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.joins import SALT, row_salt


def two_stage_count(df: DataFrame, keys: Sequence[str], out: str = "num", n: int = 16) -> DataFrame:
    keys = list(keys)
    partial = row_salt(df, n).groupBy(*keys, SALT).agg(F.count(F.lit(1)).alias("_part"))
    return partial.groupBy(*keys).agg(F.sum("_part").cast("bigint").alias(out))


def add_totals(stored: DataFrame, batch: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Stored totals plus a batch's totals per key; a key absent on one side counts 0.

    A full outer join with NULL-safe keys, for sinks that keep totals outside
    a state store.
    """
    keys, values = list(keys), list(values)
    b = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys], *[F.col(v).alias(f"_b_{v}") for v in values])
    cond = [stored[k].eqNullSafe(b[f"_b_{k}"]) for k in keys]
    joined = stored.join(b, cond, "full")
    return joined.select(
        *[F.coalesce(stored[k], b[f"_b_{k}"]).alias(k) for k in keys],
        *[(F.coalesce(stored[v], F.lit(0)) + F.coalesce(b[f"_b_{v}"], F.lit(0))).alias(v) for v in values],
    )
