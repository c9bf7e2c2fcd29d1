"""Merkle manifest of a data set, with most of its nodes left out and computed again when needed.

Every document is a leaf: the hash of its fields. The leaves of a source,
ordered by doc_id, form a tree in which every three nodes in a row have a
parent; the roots of all sources form one more tree, whose top is the root of
the data set. Only every few levels one is stored, as rows of one aligned
subtree each. To prove documents, each subtree makes its inner nodes again from
the stored row, gives the siblings on the way up, and forgets the nodes.

A source is numbered in ranges and cut into subtrees of a fixed size, so a source
that holds most documents is spread over all tasks like any other.

Defined cases: a null field has a mark of its own, unlike any text; a null
source is a source, the first one; rows with the same source and doc_id are
ordered by their hash; texts of any length are hashed whole; an empty table has
an empty manifest; fields other than ``fields`` are not covered.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.session import run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN, STEPS = 3, 5
WHOLE = -1  # the place above a tree that fits one subtree
ABOVE = "lefts array<string>, rights array<string>, subroot string, root string"


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """sha256 of the fields, each as its bytes' number, a colon and its text, or a dash if null."""
    texts = [F.col(x).cast("string") for x in fields]
    return F.sha2(F.concat(*[F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x)) for x in texts]), 256)


def node_hash(children: str) -> str:
    return sha256(children.encode()).hexdigest()


def subtree(row: dict, steps: int) -> list[list[str]]:
    """The levels from a stored row of nodes up: to a single one if this is the whole tree, else ``steps`` more."""
    levels = [row["nodes"]]
    while len(levels[-1]) > 1 if row["total"] <= FAN**steps else len(levels) <= steps:
        last = levels[-1]
        levels.append([node_hash("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a node, joined, on each level below the top."""
    lefts, rights = [], []
    for level in levels[:-1]:
        first = at - at % FAN
        lefts.append("".join(level[first:at]))
        rights.append("".join(level[at + 1 : first + FAN]))
        at //= FAN
    return lefts, rights


def fold(node: str, lefts: list[str], rights: list[str]) -> str:
    for left, right in zip(lefts, rights):
        node = node_hash(left + node + right)
    return node


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch.column(i)[at].as_py() for i, name in enumerate(batch.schema.names)}


def _batch(rows: list[tuple], names: list[str], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.record_batch([pa.array(x, schema[n]) for n, x in zip(names, columns)], names)


_TYPES = {
    "tree": pa.string(), "position": pa.int64(), "total": pa.int64(), "digest": pa.string(), "whole": pa.bool_(),
    "lefts": pa.list_(pa.string()), "rights": pa.list_(pa.string()), "subroot": pa.string(), "root": pa.string(),
    "leaf": pa.string(), "proof_sha256": pa.string(), "folded_root": pa.string(),
}


def _tops(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[pa.RecordBatch]:
    """The top of each stored subtree, as a node of the next stored level."""
    names, span = ["tree", "position", "total", "digest", "whole"], FAN**steps
    for batch in batches:
        rows = [(r["tree"], r["block"], -(-r["total"] // span), subtree(r, steps)[-1][0], r["total"] <= span) for r in _rows(iter([batch]))]
        yield _batch(rows, names, _TYPES)


def _children(batches: Iterator[pa.RecordBatch], steps: int) -> Iterator[pa.RecordBatch]:
    """For every node of the subtrees, its way up to the root."""
    names = ["tree", "position", "digest", "lefts", "rights", "subroot", "root"]
    for r in _rows(batches):
        levels, out = subtree(r, steps), []
        for at, node in enumerate(r["nodes"]):
            lefts, rights = siblings(levels, at)
            out.append((r["tree"], r["block"] * FAN**steps + at, node, lefts + r["lefts"], rights + r["rights"], r["subroot"], r["root"]))
        yield _batch(out, names, _TYPES)


@dataclass
class Forest:
    """Trees with their leaves (tree, key, position, total, digest), stored levels and tops (tree, digest)."""

    steps: int  # levels from one stored level to the next
    leaves: DataFrame
    levels: list[DataFrame]
    tops: DataFrame


def _number(leaves: DataFrame, folder: str) -> DataFrame:
    """Store leaves (tree, key, digest) with their position in their tree and its size."""
    spark, order = leaves.sparkSession, ["tree", "key", "digest"]
    leaves.write.parquet(f"{folder}/hashes")
    ordered = spark.read.parquet(f"{folder}/hashes").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    rows = spark.read.parquet(f"{folder}/ordered").withColumn("range", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("total"))
    placed = rows.join(parts, ["tree", "range"]).select("tree", "key", (F.col("at") + F.col("shift")).alias("position"), "total", "digest")
    placed.write.parquet(f"{folder}/leaves")
    return spark.read.parquet(f"{folder}/leaves")


def _grow(leaves: DataFrame, folder: str, steps: int) -> Forest:
    """Number the leaves and store every ``steps``-th level of their trees."""
    spark = leaves.sparkSession
    leaves, levels, tops = _number(leaves, folder), [], None
    nodes = leaves
    while True:
        path = f"{folder}/level{len(levels) * steps}"
        found = F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda x: x["digest"])
        rows = nodes.groupBy("tree", F.floor(F.col("position") / FAN**steps).alias("block")).agg(F.first("total").alias("total"), found.alias("nodes"))
        rows.write.parquet(path)
        levels.append(spark.read.parquet(path))
        tops_of = levels[-1].mapInArrow(lambda batches: _tops(batches, steps), "tree string, position long, total long, digest string, whole boolean")
        tops_of.write.parquet(f"{path}_tops")
        above = spark.read.parquet(f"{path}_tops")
        done = above.where("whole").select("tree", "digest")
        tops = done if tops is None else tops.union(done)
        nodes = above.where("not whole").drop("whole")
        if nodes.isEmpty():
            return Forest(steps, leaves, levels, tops)


def _ways(rows: DataFrame, steps: int) -> DataFrame:
    return rows.mapInArrow(lambda batches: _children(batches, steps), f"tree string, position long, digest string, {ABOVE}")


def _descend(forest: Forest, outer: DataFrame) -> DataFrame:
    """The lowest stored subtrees with the way from their top to the root.

    ``outer`` has the way from each tree's top: tree, lefts, rights, subroot, root.
    """
    outer = outer.select("tree", F.lit(WHOLE).cast("long").alias("place"), "lefts", "rights", "subroot", "root")
    above = outer
    for number, level in reversed(list(enumerate(forest.levels))):
        place = F.when(F.col("total") <= FAN**forest.steps, WHOLE).otherwise(F.col("block")).cast("long")
        rows = level.withColumn("place", place).join(above, ["tree", "place"]).drop("place")
        if number:
            above = outer.union(_ways(rows, forest.steps).select("tree", "position", "lefts", "rights", "subroot", "root"))
    return rows


@dataclass
class Manifest:
    """The stored levels of a data set's trees: one per source, and one over their roots."""

    sources: Forest
    top: Forest

    def root(self) -> str | None:
        """The hash that stands for the whole data set; none for an empty one."""
        found = self.top.tops.first()
        return found["digest"] if found else None


def build_manifest(spark: SparkSession, docs: DataFrame, fields: Sequence[str] = FIELDS, folder: str | None = None, steps: int = STEPS) -> Manifest:
    """Hash all documents and store every ``steps``-th level of their trees below ``folder``, by default in the job's shared folder."""
    folder = folder or run_folder(spark, "manifest")
    # A null source comes before all others, also before an empty one.
    tree = F.when(F.col("source").isNull(), "0").otherwise(F.concat(F.lit("1"), F.col("source")))
    sources = _grow(docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf_hash(fields).alias("digest")), f"{folder}/sources", steps)
    top = _grow(sources.tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), f"{folder}/top", steps)
    return Manifest(sources, top)


def _check(batches: Iterator[pa.RecordBatch], key: pa.DataType, steps: int) -> Iterator[pa.RecordBatch]:
    """Fold each document's present hash up to the root."""
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    for r in _rows(batches):
        levels, out = subtree(r, steps), []
        outer = "".join(a + b for a, b in zip(r["lefts"], r["rights"]))
        known: dict[str, str] = {}  # most documents lead to the same top of the subtree
        for entry in r["entries"]:
            at = entry["position"] - r["block"] * FAN**steps
            lefts, rights = siblings(levels, at)
            folded = None
            if entry["present"] is not None:
                top = fold(entry["present"], lefts, rights)
                folded = known[top] = known.get(top) or fold(top, r["lefts"], r["rights"])
            proof = node_hash("".join(a + b for a, b in zip(lefts, rights)) + outer)
            out.append((entry["key"], r["nodes"][at], r["subroot"], r["root"], proof, folded))
        yield _batch(out, names, _TYPES | {"doc_id": key})


def verify_documents(manifest: Manifest, docs: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check documents as they are now against the manifest.

    One row per document of the manifest: doc_id, leaf, subroot and root as
    stored, proof_sha256 (hash of all siblings on the way up), folded_root (from
    the present document; null if it is gone) and verified. Rows that share a
    doc_id are matched in the order of their hashes. Documents that the manifest
    doesn't know are left out.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    root = manifest.top.tops.select("tree", F.array().cast("array<string>").alias("lefts"), F.array().cast("array<string>").alias("rights"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    steps = manifest.sources.steps
    ways = _ways(_descend(manifest.top, root), steps)
    ways = manifest.top.leaves.select("position", F.col("key").alias("source_tree")).join(ways, "position")
    ways = ways.select(F.col("source_tree").alias("tree"), "lefts", "rights", F.col("digest").alias("subroot"), "root")
    nth = F.row_number().over(Window.partitionBy("key").orderBy("digest"))
    leaves = manifest.sources.leaves.withColumn("nth", nth)
    present = docs.select(F.col("doc_id").alias("key"), leaf_hash(fields).alias("digest")).withColumn("nth", nth)
    present = present.select(F.col("key").alias("now_key"), F.col("nth").alias("now_nth"), F.col("digest").alias("present"))
    matched = leaves.join(present, F.col("key").eqNullSafe(F.col("now_key")) & (F.col("nth") == F.col("now_nth")), "left")
    entries = matched.groupBy("tree", F.floor(F.col("position") / FAN**steps).alias("block")).agg(F.collect_list(F.struct("position", "key", "present")).alias("entries"))
    rows = _descend(manifest.sources, ways).join(entries, ["tree", "block"])
    kind = docs.schema["doc_id"].dataType
    arrow = to_arrow_type(kind)
    schema = f"doc_id {kind.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = rows.mapInArrow(lambda batches: _check(batches, arrow, steps), schema)
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
