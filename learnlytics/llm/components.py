"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import run_folder


def store(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the job's shared folder and read them back, which cuts their lineage."""
    path = f"{run_folder(spark, name)}/rows"
    rows.write.parquet(path)
    return spark.read.parquet(path)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Columns node and component (the least node reachable) for all nodes of links (a, b).

    Rounds of large and small stars: each node hands its neighbours its least
    neighbour, until every node points at its component's least node. The
    minimum is an aggregate, so a node with very many links needs no list of
    them. Rounds grow with the logarithm of the longest path.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = store(spark, links, "components"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("node"))
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
        links = store(spark, small.where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = now
