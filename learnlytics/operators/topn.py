"""Top-N per group.

``top_n_rows`` keeps at most N rows per group; Spark plans it with a
map-side ``WindowGroupLimit`` so only N rows per group and task reach the
shuffle.  ``top_distinct_values`` keeps every row holding one of the N
best distinct values: the ranking runs over the distinct values of each
group (a combining aggregate, so a hot group costs no more than its number
of distinct values).  The kept values, at most N per group, are staged in
the shared job folder, so Spark knows their size, and matched back to the rows
with a null-safe join. While they are small, the rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from learnlytics.sinks.writers import stage


def top_n_rows(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rownum"
) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_distinct_values(
    df: DataFrame,
    partition: Sequence[str],
    value: str,
    n: int,
    descending: bool,
    rank_col: str = "rk",
    among: DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``value`` is among the N highest (or lowest) distinct values.

    Descending ranks NULL after every number; ascending ranks it first. With
    ``among``, the values of these rows are ranked instead.
    """
    partition = list(partition)
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    values = (df if among is None else among).select(*partition, value).distinct()
    w = Window.partitionBy(*partition).orderBy(order)
    kept = values.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
    kept = stage(kept.select(*[F.col(c).alias(f"_k_{c}") for c in partition], F.col(value).alias("_k_v"), rank_col), "top_values")
    cond = [df[c] == kept[f"_k_{c}"] for c in partition] + [df[value].eqNullSafe(kept["_k_v"])]
    joined = df.join(kept, cond, "inner")
    return joined.drop(*[f"_k_{c}" for c in partition], "_k_v")
