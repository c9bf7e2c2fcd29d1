"""Exact duplicates by Grace hash partitioning, whatever the size of a group.

Texts are compared without white space. Each task first merges the copies in
its own share of the documents. What is left is partitioned by hash, and each
partition streams past an open-addressing table that compares complete texts
and holds a bounded number of bytes. Texts that find no room are written out and
partitioned again by another hash, until nothing is left over. As room only
shrinks, a text without room never was in the table, so all its copies go on
together and no copy is lost. Every level is a table in the job's shared folder.

A group never meets in one task: a task sees one row for each earlier share
that held the text, and sizes and choices are summed up along those rows.

Defined cases: a null text is an empty one, and all empty texts are equal; a
null doc_id counts as the smallest; of rows with the same doc_id and text, one
stays; a text longer than the table's room is held alone; an empty table gives an
empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.lines import BLANKS
from learnlytics.llm.words import slices, text_bytes
from learnlytics.session import run_folder
from learnlytics.sources.tables import read_table

TABLE_BYTES = 48 << 20
ENTRY_BYTES = 250  # what an entry takes besides its text


class TextTable:
    """Open addressing with linear probing; texts are equal only if all their bytes are."""

    def __init__(self, most: int):
        self.room, self.slots, self.entries = most, [-1] * 1024, []

    def owner(self, key: int, text: bytes, record: int) -> int | None:
        """The record that brought this text first; None if the text is new and finds no room."""
        mask = len(self.slots) - 1
        at = key & mask
        while self.slots[at] >= 0:
            known_key, known_text, first = self.entries[self.slots[at]]
            if known_key == key and known_text == text:
                return first
            at = (at + 1) & mask
        if self.entries and len(text) + ENTRY_BYTES > self.room:
            return None
        self.room -= len(text) + ENTRY_BYTES
        self.slots[at] = len(self.entries)
        self.entries.append((key, text, record))
        if 2 * len(self.entries) > len(self.slots):
            self._grow()
        return record

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, (key, _, _) in enumerate(self.entries):
            at = key & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def plain_texts(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Each text without white space, and the code points of the whole text."""
    data, offsets = text_bytes(texts)
    keep = (data != 32) & ((data - np.uint8(9)) > 4)
    plain = data[keep].tobytes()
    cuts = np.append(0, np.cumsum(keep, dtype=np.int64))[offsets].tolist()
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))[offsets]
    return [plain[a:b] for a, b in zip(cuts, cuts[1:])], np.diff(points)


def _merge_share(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """Number the documents of a task and keep one text of each set of copies in it."""
    record, table = TaskContext.get().partitionId() << 32, TextTable(room)
    for part in slices(batches):
        texts, points = plain_texts(part.column("text"))
        digests, firsts, kept = [], [], []
        for at, text in enumerate(texts, record):
            digest = sha256(text).digest()
            key = int.from_bytes(digest[:8], "little")
            first = table.owner(key, text, at)
            if first is None:
                table = TextTable(room)
                first = table.owner(key, text, at)
            digests.append(digest)
            firsts.append(first)
            kept.append(text if first == at else None)
        numbers = pa.array(np.arange(record, record + len(texts)))
        record += len(texts)
        yield pa.record_batch(
            [part.column("doc_id"), numbers, pa.array(points), pa.array(digests, pa.binary()), pa.array(firsts, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "record", "points", "digest", "first", "plain"],
        )


def _merge_partition(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """Name the first record of each text; texts without room keep their content and no name."""
    table = TextTable(room)
    for part in slices(batches, "plain"):
        firsts, kept = [], []
        for record, digest, text in zip(part.column("record").to_pylist(), part.column("digest").to_pylist(), part.column("plain").to_pylist()):
            firsts.append(table.owner(int.from_bytes(digest[:8], "little"), text, record))
            kept.append(text if firsts[-1] is None else None)
        yield pa.record_batch(
            [part.column("record"), part.column("digest"), pa.array(firsts, pa.int64()), pa.array(kept, pa.binary())],
            ["record", "digest", "first", "plain"],
        )


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _partition_texts(spark: SparkSession, left: DataFrame, folder: str, room: int) -> DataFrame:
    """The first record of the same text for every record: columns record and first."""
    merge = lambda batches: _merge_partition(batches, room)
    found, level = [], 0
    while True:
        size = left.select(F.coalesce(F.sum(F.length("plain") + ENTRY_BYTES), F.lit(0))).first()[0]
        if not size and found:
            break
        parts = max(spark.sparkContext.defaultParallelism, -(-int(size) * 5 // (4 * room)))
        dealt = left.repartition(parts, F.xxhash64("digest", F.lit(level)))
        level_rows = _store(dealt.mapInArrow(merge, "record long, digest binary, first long, plain binary"), f"{folder}/level{level}")
        found.append(level_rows.where("first is not null").select("record", "first"))
        left, level = level_rows.where("first is null").select("record", "digest", "plain"), level + 1
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def copy_groups(spark: SparkSession, docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the text without white space).

    Of equal texts the longest in code points stays, with white space counted, then the one with the smallest doc_id.
    """
    folder = run_folder(spark, "exact_copies")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, record long, points long, digest binary, first long, plain binary"
    records = _store(docs.select("doc_id", "text").mapInArrow(lambda batches: _merge_share(batches, table_bytes), schema), f"{folder}/records")
    links = _partition_texts(spark, records.where("plain is not null").select("record", "digest", "plain"), folder, table_bytes)
    links = links.select(F.col("record").alias("share"), F.col("first").alias("group"))
    best = F.min(F.struct((-F.col("points")).alias("shorter"), "doc_id", "record")).alias("best")
    shares = records.groupBy(F.col("first").alias("share")).agg(F.count("*").alias("size"), best).join(links, "share")
    groups = shares.groupBy("group").agg(F.sum("size").alias("group_size"), F.min("best").alias("best"))
    verdicts = links.join(groups, "group").select("share", "group_size", "best")
    return records.join(verdicts, F.col("first") == F.col("share")).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("record") == F.col("best.record")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay; columns as given."""
    kept = copy_groups(spark, docs).where("kept").select(F.struct("doc_id", "text_sha256").alias("kept_row"))
    digest = F.sha2(F.translate(F.coalesce("doc.text", F.lit("")), BLANKS, ""), 256)
    rows = docs.select(F.struct("*").alias("doc")).withColumn("row", F.struct(F.col("doc.doc_id").alias("doc_id"), digest.alias("text_sha256")))
    longest = F.max_by("doc", F.length(F.coalesce("doc.text", F.lit("")))).alias("doc")  # among rows that share doc_id and text
    return rows.join(kept, F.col("row").eqNullSafe(F.col("kept_row")), "left_semi").groupBy("row").agg(longest).select("doc.*")


def exact_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return copy_groups(spark, read_table(spark, base, "documents"))
