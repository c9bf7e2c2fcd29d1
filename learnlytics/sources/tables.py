"""Table access by name below a base folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


TEXT_PARTITIONS = ("dt", "dn")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """A table written partitioned by day and tenant, with ``dt`` and ``dn`` kept as text.

    Partition discovery would read ``dt=20240319`` back as an integer.
    """
    from pyspark.sql import types as T

    inferred = spark.read.parquet(path).schema
    fields = [
        T.StructField(f.name, T.StringType() if f.name in TEXT_PARTITIONS else f.dataType, f.nullable) for f in inferred
    ]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base, name))


def scan_partition(
    spark: SparkSession,
    path: str,
    day: str | None = None,
    tenant: str | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Chosen columns of a table partitioned by ``dt``/``dn``, whole or one day and tenant.

    The day and tenant are compared as text, so they prune partitions and
    reach the Parquet scan as pushed filters.
    """
    from pyspark.sql import functions as F

    df = read_partitioned(spark, path)
    if day is not None:
        df = df.where(F.col("dt") == F.lit(str(day)))
    if tenant is not None:
        df = df.where(F.col("dn") == F.lit(tenant))
    return df.select(*columns) if columns else df
