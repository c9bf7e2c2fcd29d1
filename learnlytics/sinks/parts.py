"""Tables kept in hash parts, of which a load rewrites only those it changes.

Rows are dealt to parts by their key. A load writes the parts it changes whole,
each to a folder of its own (``parts=<count>/v=<load>/part=<n>``), and leaves the
others as they are; the table is the newest committed folder of every part. The
number of parts is set by the first load and kept. A load that failed has no
``_SUCCESS`` marker: it is not read, and the next load takes its place. Replaced
folders are kept; expiring them is left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART, _FILLER = "part", "_filler"


@dataclass(frozen=True)
class PartedTable:
    """``keys`` decide the part of a row; ``parts`` is the number of parts if the table does not exist yet."""

    root: str
    schema: T.StructType
    keys: Sequence[str]
    parts: int = 64

    def _folders(self, spark: SparkSession) -> tuple[int, int, dict[int, str]]:
        """The number of parts, the next load and the newest folder of each part."""
        jvm, top = spark._jvm, f"{self.root.rstrip('/')}/parts=*/v=*"
        fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        found = lambda name: [s.getPath() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{top}/{name}")) or []]
        number = lambda path: int(path.getName().split("=", 1)[1])
        done = {number(p.getParent()): number(p.getParent().getParent()) for p in found("_SUCCESS")}
        newest = {number(p): p.toString() for p in sorted(found(f"{_PART}=*"), key=lambda p: number(p.getParent())) if number(p.getParent()) in done}
        return next(iter(done.values()), self.parts), max(done, default=-1) + 1, newest

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField(_FILLER, T.BooleanType())])
        return spark.read.schema(stored).parquet(*folders).where(~F.col(_FILLER)).drop(_FILLER)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, list(self._folders(spark)[2].values()))

    def merge(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], replaced: str = "false") -> list[int]:
        """Rewrite the parts that ``rows`` or the stored rows matching the SQL condition ``replaced`` fall into.

        ``merge(stored, rows)`` gets all stored rows of these parts and returns their new ones.
        The parts rewritten are returned.
        """
        spark = rows.sparkSession
        count, load, newest = self._folders(spark)
        part = F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int").alias(_PART)
        changed = rows.select(part).union(self._read(spark, list(newest.values())).where(replaced).select(part)).distinct()
        touched = sorted(r[0] for r in changed.collect())  # at most one row per part
        stored = self._read(spark, [newest[p] for p in touched if p in newest])
        new = merge(stored, rows).select(*self.schema.fieldNames(), F.lit(False).alias(_FILLER), part)
        # A part left without rows needs a folder too, or its former rows would be read again.
        filler = spark.range(count).where(F.col("id").isin(touched)).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema], F.lit(True).alias(_FILLER), F.col("id").cast("int").alias(_PART)
        )
        new.union(filler).hint("rebalance", _PART).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(_PART).parquet(
            f"{self.root.rstrip('/')}/parts={count}/v={load:012d}"
        )
        return touched
