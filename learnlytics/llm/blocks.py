"""Blocks of documents, and 64-bit keys exchanged between them.

Looking up each word or phrase of a corpus as a row of its own would cost many
times the size of the corpus. Documents are therefore written once as
compressed blocks of a few megabytes. A block sends its distinct keys, grouped
by key range, as one array per range; each range counts them over all blocks
and answers to the blocks that asked. There are about as many ranges as blocks,
so neither a block nor a range grows with the corpus.

The blocks are a table in the job's shared folder, so lost tasks are redone
from it and every stage sees the same blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.words import find_words, slices
from learnlytics.session import run_folder

BLOCK_BYTES = 8 << 20
LEAST_RANGES = 64


def pack(batches: list[pa.RecordBatch], level: int = 3) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", level))) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_all().combine_chunks().to_batches()[0]


_ZSTD = pa.Codec("zstd", 3)


def squeeze(values: np.ndarray, level: int = 3) -> bytes:
    """Whole numbers, compressed with their equal-valued high bytes side by side."""
    values = np.ascontiguousarray(values, np.int64).reshape(-1)
    planes, parts = np.zeros((8, len(values)), np.uint8), values.view(np.uint8).reshape(-1, 8)
    for i in range((int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8):  # the others are 0
        planes[i] = parts[:, i]
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", level).compress(planes, asbytes=True)


def expand(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_ZSTD.decompress(data[8:], count * 8, asbytes=True), np.uint8).reshape(8, count)
    return np.ascontiguousarray(planes.T).view(np.int64).reshape(-1)


def write_blocks(spark: SparkSession, docs: DataFrame, name: str, size: int = BLOCK_BYTES, level: int = 3) -> DataFrame:
    """Store documents as rows (block, data) of about ``size`` bytes of text, or one longer document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, held_bytes = TaskContext.get().partitionId() << 32, [], 0
        for part in slices(batches, most=size // 4):
            held.append(part)
            held_bytes += part.column("text").nbytes
            if held_bytes >= size * 3 // 4:
                yield pa.record_batch([pa.array([number]), pa.array([pack(held, level)])], ["block", "data"])
                number, held, held_bytes = number + 1, [], 0
        if held:
            yield pa.record_batch([pa.array([number]), pa.array([pack(held, level)])], ["block", "data"])

    path = f"{run_folder(spark, name)}/blocks"
    docs.mapInArrow(cut, "block long, data binary").write.option("compression", "none").parquet(path)
    return spark.read.parquet(path)


def range_count(blocks: DataFrame) -> int:
    return max(LEAST_RANGES, blocks.count())


def word_hashes(block: pa.RecordBatch, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block and the first word of each text."""
    found = [find_words(part.column("text"), lower) for part in slices(iter([block]))]
    counts = [np.diff(w.first) for w in found]
    return np.concatenate([w.hashes for w in found]), np.concatenate([[0], *counts]).cumsum()


def split_keys(keys: np.ndarray, ranges: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted keys that belong to each of ``ranges`` equal key ranges."""
    at = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(at)) + 1
    for begin, end in zip(np.append(0, cuts), np.append(cuts, len(keys))):
        if end > begin:
            yield int(at[begin]), slice(begin, end)


def send_keys(block: int, keys: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows (range, block, keys) with the distinct keys of a block; repeated ones stand twice."""
    found, counts = np.unique(keys, return_counts=True)
    found = np.repeat(found, np.minimum(counts, 2))
    parts = list(split_keys(found, ranges))
    return pa.record_batch(
        [pa.array([r for r, _ in parts], pa.int64()), pa.array([block] * len(parts), pa.int64()), pa.array([found[s].tobytes() for _, s in parts], pa.binary())],
        ["range", "block", "keys"],
    )


def shared_keys(sent: DataFrame) -> DataFrame:
    """For each block, those of its keys that occur more than once in all blocks: (block, keys)."""

    def count(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]
        found = np.sort(np.concatenate(parts))
        shared = np.unique(found[1:][found[1:] == found[:-1]])
        answers = []
        for part in parts:
            at = np.searchsorted(shared, part)
            at[at == len(shared)] = 0
            answers.append(np.unique(part[shared[at] == part] if len(shared) else part[:0]).tobytes())
        return pa.table({"block": table.column("block"), "keys": pa.array(answers, pa.binary())})

    return sent.groupBy("range").applyInArrow(count, "block long, keys binary").where(F.length("keys") > 0)


def with_keys(blocks: DataFrame, answers: DataFrame, use: Callable[[int, pa.RecordBatch, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``use(block, documents, sorted keys)`` for every block and the keys answered to it."""

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in right.column("keys").to_pylist()]
        keys = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
        out = [
            use(block, unpack(data), keys)
            for block, data in zip(left.column("block").to_pylist(), left.column("data").to_pylist())
        ]
        return pa.Table.from_batches(out)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, schema)


def among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted keys."""
    if not len(keys):
        return np.zeros(len(values), bool)
    order = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return keys[order] == values
