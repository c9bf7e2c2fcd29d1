"""Serving tables written from ``foreachBatch``, replay-safe by batch id.

Two layouts:

* **Snapshot** (``replace_sink``): batch ``n`` writes the whole table to
  ``v=<n>``; readers take the newest folder with a ``_SUCCESS`` marker.  Used
  for small tables recomputed whole each batch (funnels, leaderboards).
* **Change log** (``upsert_sink``): batch ``n`` writes only the rows whose
  key changed to ``v=<n>``; the table is the newest row per key.  Every
  ``compact_every`` batches the newest rows are also written whole to
  ``c=<n>``, and readers start from the newest compaction, so neither
  writing nor reading has to touch the whole history.

A batch replayed after a failure overwrites its own folder, so results
never double count.  Old folders are kept; expiring them is left to the
table's owner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPACT_EVERY = 50
_VERSION = "_version"
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def _dir(root: str, prefix: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{prefix}={batch_id:012d}"


def _listing(spark: SparkSession, root: str, prefix: str) -> list[int]:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{prefix}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return _listing(spark, root, "v")


def write_version(df: DataFrame, root: str, batch_id: int, prefix: str = "v") -> None:
    df.write.mode("overwrite").option("compression", "snappy").parquet(_dir(root, prefix, batch_id))


def read_version(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest committed snapshot (older than ``before`` when given), else empty."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_dir(root, "v", versions[-1]))


def replace_sink(root: str):
    """foreachBatch function: the batch is the whole new table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, root, batch_id)

    return sink


def _newest_per_key(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), _VERSION).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in columns])


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The change-log table as of batch ``upto`` (default: all committed batches)."""
    compactions = [c for c in _listing(spark, root, "c") if upto is None or c <= upto]
    start = compactions[-1] if compactions else -1
    changes = [v for v in _listing(spark, root, "v") if v > start and (upto is None or v <= upto)]
    parts = []
    if compactions:
        parts.append(spark.read.schema(schema).parquet(_dir(root, "c", start)).withColumn(_VERSION, F.lit(start).cast("long")))
    for v in changes:
        parts.append(spark.read.schema(schema).parquet(_dir(root, "v", v)).withColumn(_VERSION, F.lit(v).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return _newest_per_key(rows, keys, schema.fieldNames())


def merge_batch(rows: DataFrame, batch_id: int, root: str, keys: Sequence[str], schema: T.StructType, merge: Merge) -> DataFrame:
    """Merge a batch's rows into a change-log table and return the changed rows as stored.

    ``merge(stored, rows)`` gets the stored rows of the keys in ``rows``, as they
    were before this batch, so a replayed batch gives the same result.
    """
    spark = rows.sparkSession
    touched = rows.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    stored = read_latest(spark, root, schema, keys, upto=batch_id - 1).join(touched, same, "left_semi")
    upsert_sink(root, keys, schema)(merge(stored, rows), batch_id)
    return spark.read.schema(schema).parquet(_dir(root, "v", batch_id))


def merge_sink(root: str, keys: Sequence[str], schema: T.StructType, merge: Merge):
    """foreachBatch function around ``merge_batch``; the batch is read several times, but computed once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            merge_batch(batch, batch_id, root, keys, schema, merge)
        finally:
            batch.unpersist()

    return sink


def upsert_sink(root: str, keys: Sequence[str], schema: T.StructType, compact_every: int = COMPACT_EVERY, live: Column | None = None):
    """foreachBatch function: append the batch's changed rows; compact now and then.

    Rows that are not ``live`` mark keys that have left the table; a compaction leaves them out.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select(*schema.fieldNames()), root, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            spark = batch.sparkSession
            latest = read_latest(spark, root, schema, keys, upto=batch_id)
            write_version(latest if live is None else latest.where(live), root, batch_id, prefix="c")

    return sink
