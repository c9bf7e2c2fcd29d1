"""Session settings that jobs change for a while."""

import pathlib

import pytest

from learnlytics.session import brief_shuffles


def shuffle_files(spark) -> set:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {p for folder in manager.localDirs() for p in pathlib.Path(folder.getPath()).rglob("shuffle_*.data")}


def test_shuffles_end_with_their_query(spark, tmp_path):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, files = spark.conf.get(key, None), shuffle_files(spark)
    rows = spark.range(1000).groupBy("id").count()
    with pytest.raises(ZeroDivisionError), brief_shuffles(spark):
        rows.write.parquet(str(tmp_path / "counts"))
        assert shuffle_files(spark) <= files
        1 / 0
    assert spark.conf.get(key, None) == before
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 1000
