"""Near-duplicate documents by HyperMinHash.

Documents are linked if their sets of word shingles have a Jaccard similarity
of at least ``percent`` hundredths; linked documents form groups, and each
group keeps its least doc_id.

1. Documents with equal sets are one class from the start, so thousands of
   copies cost one row each.
2. Classes are compared where a band of their compressed registers is equal.
   In each band bucket all members are first compared with its most central
   one, which has the least share of shingles that no other candidate has. So
   even a large group of near copies joins up without listing its pairs.
3. Members still apart within a bucket are then compared with each other,
   unless it is certain that they stay below the limit: a pair has at most as
   many shingles in common as the lesser number of non-private ones, summed over
   hash classes. So no link between different parts is lost.

Pairs go through the collision-corrected estimate first and are confirmed on
the full shingle sets.

Defined cases: a null or empty text has no shingle and is linked with nothing;
a text of fewer words than a shingle is one shingle; with equal ids the rows
count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.components import connected_components, store
from learnlytics.llm.hyperminhash import SHINGLE, band_keys, estimate, shingle_sets, sketch
from learnlytics.llm.words import mix, slices
from learnlytics.sources.tables import read_table

PERCENT = 85
#: The estimate's error is about 0.02, so this leaves out no pair that reaches the limit.
MARGIN = 0.12
PARTS = 64


def _sketches(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), shingle)
            columns = [
                part.column("doc_id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([x.sum(dtype=np.uint64) for x in sets], pa.uint64()).view(pa.int64()),
                pa.array([mix(x).sum(dtype=np.uint64) for x in sets], pa.uint64()).view(pa.int64()),
                pa.array([sketch(x).tobytes() if len(x) else None for x in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "sum_a", "sum_b", "registers"])

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = np.concatenate([band_keys(np.frombuffer(x, np.uint16)) for x in batch.column("registers").to_pylist()])
            ids = np.repeat(batch.column("doc_id").to_numpy(), len(keys) // batch.num_rows)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(ids)], ["band", "id"])


def _likely(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("left", "right"))
                near = estimate(left, right) >= percent / 100 - MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each set, and how many of its shingles others have too: overall and for each of PARTS hash classes."""
    for batch in batches:
        sizes, profiles = [], []
        for shingles, private in zip(batch.column("shingles"), batch.column("private")):
            values = shingles.values.to_numpy()
            sizes.append(len(values))
            profile = np.bincount(values & (PARTS - 1), minlength=PARTS)
            if private.is_valid:
                profile = profile - np.bincount(private.values.to_numpy() & (PARTS - 1), minlength=PARTS)
            profiles.append(profile.astype(np.int32))
        columns = [
            batch.column("doc_id"),
            pa.array(sizes, pa.int32()),
            pa.array([int(x.sum()) for x in profiles], pa.int32()),
            pa.array(profiles, pa.list_(pa.int32())),
        ]
        yield pa.record_batch(columns, ["sized", "size", "open", "profile"])


def _linked(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = left.values.to_numpy(), right.values.to_numpy()
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def _both_sides(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The pairs with ``column`` of both of their ids, as left and right."""
    for end, name in (("b", "right"), ("a", "left")):
        pairs = pairs.join(values.select(F.col("doc_id").alias("at"), F.col(column).alias(name)), F.col(end) == F.col("at")).drop("at")
    return pairs


def near_copy_groups(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (null for a null doc_id), kept."""
    docs = docs.select("doc_id", "text")
    columns = "doc_id long, n_shingles long, sum_a long, sum_b long, registers binary"
    sketched = store(spark, docs.mapInArrow(_sketches(shingle), columns), "near_copies")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    first = sketched.select("doc_id", "registers").join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    bands = first.mapInArrow(_bands, "band long, id long")
    shared = bands.groupBy(F.col("band").alias("shared")).agg(F.count("*").alias("size")).where("size > 1")
    members = store(spark, bands.join(shared, F.col("band") == F.col("shared")).select("band", "id").distinct(), "near_copies")
    sets = docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = pa.array([x.view(np.int64) for x in shingle_sets(part.column("text"), shingle)], pa.list_(pa.int64()))
            yield pa.record_batch([part.column("doc_id"), found], ["doc_id", "shingles"])

    sets = store(spark, sets.mapInArrow(full_sets, "doc_id long, shingles array<long>"), "near_copies")

    def confirm(pairs: DataFrame) -> DataFrame:
        likely = _both_sides(pairs, first, "registers").mapInArrow(_likely(percent), "a long, b long")
        return _both_sides(likely, sets, "shingles").mapInArrow(_linked(percent), "a long, b long")

    # Shingles that other candidates have too: no more can be common to a pair.
    holders = sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("sets"), F.min("doc_id").alias("only"))
    private = holders.where("sets = 1").groupBy(F.col("only")).agg(F.collect_list("shingle").alias("private"))
    sizes = sets.join(private, F.col("doc_id") == F.col("only"), "left").select("doc_id", "shingles", "private")
    sizes = sizes.mapInArrow(_profiles, "sized long, size int, open int, profile array<int>")
    members = store(spark, members.join(sizes, F.col("id") == F.col("sized")).drop("sized"), "near_copies")

    central = F.struct(-F.col("open") / F.col("size"), "id")
    hubs = members.groupBy(F.col("band").alias("hub_band")).agg(F.min(central).getField("id").alias("hub"))
    pairs = members.join(hubs, F.col("band") == F.col("hub_band")).where("id <> hub")
    links = store(spark, confirm(pairs.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()), "near_copies")
    groups = connected_components(spark, links)

    placed = members.join(groups, F.col("id") == F.col("node"), "left")
    placed = store(spark, placed.select("band", "id", "size", "open", "profile", F.coalesce("component", "id").alias("part")), "near_copies")
    parts = placed.groupBy("band", "part").agg(F.count("*").alias("members"))
    main = parts.groupBy(F.col("band").alias("main_band")).agg(F.max_by("part", F.struct("members", "part")).alias("main"), F.count("*").alias("parts"))
    main = main.where("parts > 1").drop("parts")
    open_bands = placed.join(main, F.col("band") == F.col("main_band")).drop("main_band")
    sided = lambda x: open_bands.select("band" if x == "a" else F.col("band").alias("band_b"), *[F.col(c).alias(f"{c}_{x}") for c in ("id", "part", "size", "open", "profile")], *(["main"] if x == "a" else []))
    reaches = lambda common: 100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)
    common = F.aggregate(F.zip_with("profile_a", "profile_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    # A pair with the main part is listed from its other end, any other pair from its lesser id.
    rest = sided("a").where("part_a <> main").join(
        sided("b"),
        (F.col("band") == F.col("band_b"))
        & (F.col("part_a") != F.col("part_b"))
        & ((F.col("part_b") == F.col("main")) | (F.col("id_a") < F.col("id_b")))
        & reaches(F.least("open_a", "open_b"))
        & reaches(common),
    )
    rest = rest.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    groups = connected_components(spark, links.union(confirm(rest)))

    placed = classes.join(groups, F.col("class_id") == F.col("node"), "left")
    placed = placed.select(*[F.col(c).alias(f"of_{c}") for c in same_set], F.coalesce("component", "class_id").alias("component"))
    same = [F.col(c) == F.col(f"of_{c}") for c in same_set]
    found = sketched.drop("registers").join(placed, same[0] & same[1] & same[2], "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(spark, read_table(spark, base, "documents"))
