"""Table writers.

Daily tables are partitioned by load day and tenant. Rerunning a day replaces
that day as a whole, tenants without rows included, and leaves other days.  A rebalance hint keeps files few per partition without pushing
a large partition through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession

from learnlytics.session import run_folder


def write_partitions(
    df: DataFrame,
    path: str,
    day: str | None = None,
    partition_by: Sequence[str] = ("dt", "dn"),
    mode: str = "overwrite",
    compression: str = "snappy",
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write ``df`` partitioned; ``overwrite`` replaces ``day``, or the whole table without one.

    With a day, ``df`` must hold rows of that day only. ``append`` adds files instead.  Files are capped at ``max_records_per_file``.
    """
    cols = list(partition_by)
    if day is not None:
        df, path = df.drop(cols[0]), f"{path}/{cols[0]}={day}"
        cols = cols[1:]
    out = df.hint("rebalance", *cols) if cols else df
    writer = (
        out.write.mode(mode)
        .option("compression", compression)
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table (dimension logs carry no load day)."""
    writer = df.write.mode("overwrite").option("compression", "snappy").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(
    df: DataFrame,
    name: str,
    folder: str,
    day: str | None = None,
    key: str = "orderid",
    buckets: int = 10,
    partition_by: Sequence[str] = ("dt", "dn"),
) -> str:
    """Store ``df`` in ``folder`` as a catalog table bucketed and sorted on ``key``; returns the table's full name.

    Joins of two such tables on ``key`` read matching buckets side by side
    and need no shuffle; at most ``buckets`` tasks take part, so give a large
    warehouse more. The table is named after its folder, so warehouses in one
    catalog keep their own. With a ``day``, ``df`` must hold rows of that day
    only; they replace the whole day, tenants without rows included. Without
    one, the whole table is replaced.
    """
    spark, path = df.sparkSession, f"{folder.rstrip('/')}/{name}"
    table = f"{name}_{md5(path.encode()).hexdigest()[:12]}"
    new = not spark.catalog.tableExists(table)
    if new:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'static', compression 'snappy') "
            f"PARTITIONED BY ({', '.join(partition_by)}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    ordered = [c for c in df.columns if c not in partition_by] + list(partition_by)
    target = ""
    if day is not None:
        ordered.remove(partition_by[0])
        target = f"PARTITION ({', '.join([f"{partition_by[0]} = '{day}'", *partition_by[1:]])})"
    spark.sql(f"INSERT OVERWRITE TABLE {table} {target} SELECT * FROM {{rows}}", rows=df.select(*ordered))
    if new:
        spark.sql(f"MSCK REPAIR TABLE {table}")  # finds days that were stored under another catalog
    return table


def read_bucketed(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a small intermediate result to the shared job folder and read it back.

    Its size is then known before it is joined, and its lineage is cut.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_many(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``stage`` several small frames at once, as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        futures = {name: pool.submit(stage, df, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def run_concurrently(tasks) -> None:
    """Run independent write tasks (callables) as concurrent Spark jobs; re-raise failures."""
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tasks)))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()
