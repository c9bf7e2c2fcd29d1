"""Join strategies for a large fact against a keyed dimension.

* ``salted_left_join``: a hot key on the fact side is spread over ``n``
  salt values; the dimension is copied once per salt.  The salt comes from
  a hash of the row, so reruns and retried tasks place rows identically.
* ``broadcast_left_join``: ships the dimension whole to every task if its
  measured bytes allow; a larger one is joined as Spark sees fit.

Other joins against dimensions are plain joins: Spark broadcasts small sides by
its own threshold and splits skewed keys at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def row_salt(df: DataFrame, n: int) -> DataFrame:
    """Add a deterministic salt in [0, n) hashed from every column of the row."""
    return df.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)).cast("int"))


def salted_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], n: int = 100, how: str = "left") -> DataFrame:
    """``fact JOIN dim USING keys`` (left or inner) with every key split ``n`` ways."""
    keys = list(keys)
    salted_fact = row_salt(fact, n)
    copies = dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    joined = salted_fact.join(copies.hint("merge"), [*keys, SALT], how)
    return joined.drop(SALT)


def salted_left_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], n: int = 100) -> DataFrame:
    return salted_join(fact, dim, keys, n, "left")


def text_bytes(df: DataFrame) -> int:
    """Bytes of all rows written as JSON, an upper bound for their texts and numbers."""
    return df.agg(F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()[0]


def broadcast_left_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Left join that sends ``dim`` to every task when it has at most ``max_bytes``."""
    small = text_bytes(dim) <= max_bytes
    return fact.join(F.broadcast(dim) if small else dim, list(keys), "left")
