"""Starting stream jobs and reading their serving tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from learnlytics.streaming.snapshots import read_latest, read_version


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep stream state in RocksDB (on local disk, checkpointed), unless a store is named."""
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKSDB)


@dataclass(frozen=True)
class JobPaths:
    """Checkpoint and serving-table folders of one stream job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"


def state_width(spark: SparkSession, requested: int | None = None) -> int:
    """Number of state partitions for a new stream: as requested, else twice the cluster's cores."""
    return requested or max(1, 2 * spark.sparkContext.defaultParallelism)


def start(
    frame: DataFrame,
    sink: Callable[[DataFrame, int], None],
    paths: JobPaths,
    output_mode: str,
    available_now: bool = True,
    processing_time: str = "3 seconds",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``frame`` into a foreachBatch ``sink`` with a durable checkpoint.

    ``available_now`` drains what is there and stops (backfills, tests);
    otherwise the job runs on a fixed micro-batch interval.  State stays
    in RocksDB so all-time keyed state need not fit in executor memory.
    The state width is fixed when a checkpoint is first created; it is set
    for this query only and the session's shuffle width is left as it was.
    """
    spark = frame.sparkSession
    use_rocksdb_state(spark)
    writer = frame.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_width(spark, state_partitions)))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_until_drained(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def serving_table(spark: SparkSession, paths: JobPaths, schema: T.StructType, keys=None) -> DataFrame:
    """The job's serving table: a change log when ``keys`` are given, else a snapshot."""
    if keys:
        return read_latest(spark, paths.table, schema, keys)
    return read_version(spark, paths.table, schema)


def start_console(frame: DataFrame, output_mode: str = "update", rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's rows, for watching a job by hand."""
    return frame.writeStream.outputMode(output_mode).format("console").option("numRows", rows).option("truncate", False).start()
