"""Reruns replace exactly what they reload, and odd input neither fails nor distorts results."""

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from learnlytics.operators.history import merge_history
from learnlytics.sinks.writers import read_bucketed, replace_table, write_bucketed, write_partitions
from learnlytics.sources.json_logs import parse_object
from learnlytics.sources.tables import read_partitioned
from learnlytics.streaming.archive import escape_breaks, restore_breaks
from learnlytics.streaming.feeds import FEED_SCHEMA
from learnlytics.streaming.parsing import parse_video
from learnlytics.streaming.runner import JobPaths, run_until_drained, serving_table
from learnlytics.streaming.video import KEYS, STATE_SCHEMA, start_video_state, video_state


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_reload_of_a_day_leaves_nothing_stale(spark, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        path, schema = folder(), "id int, dt string, dn string"
        write_partitions(spark.createDataFrame([(1, "20240318", "webA")], schema), path, "20240318")
        write_partitions(spark.createDataFrame([(2, "20240319", "webA"), (3, "20240319", "webB")], schema), path, "20240319")
        write_partitions(spark.createDataFrame([(4, "20240319", "webA")], schema), path, "20240319")
        rows = {tuple(r) for r in read_partitioned(spark, path).select("id", "dt", "dn").collect()}
        assert rows == {(1, "20240318", "webA"), (4, "20240319", "webA")}
        table = folder()
        replace_table(spark.createDataFrame([(1, "webA"), (2, "webB")], "id int, dn string"), table, ["dn"])
        replace_table(spark.createDataFrame([(3, "webA")], "id int, dn string"), table, ["dn"])
        assert [r.id for r in spark.read.parquet(table).collect()] == [3]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_bucketed_tables_keep_to_their_warehouse_and_day(spark):
    """Two warehouses in one catalog, a day reloaded without a tenant, and a folder that the catalog has forgotten."""
    schema, one, two = "orderid int, dt string, dn string", folder(), folder()
    orders = lambda *rows: spark.createDataFrame(rows, schema)
    stored = lambda table: {tuple(r) for r in read_bucketed(spark, table).select("orderid", "dt", "dn").collect()}
    first = write_bucketed(orders((1, "20240318", "webA"), (2, "20240319", "webA"), (3, "20240319", "webB")), "orders", one)
    second = write_bucketed(orders((9, "20240318", "webC")), "orders", two)
    assert stored(first) == {(1, "20240318", "webA"), (2, "20240319", "webA"), (3, "20240319", "webB")} and stored(second) == {(9, "20240318", "webC")}
    write_bucketed(orders((4, "20240319", "webA")), "orders", one, "20240319")
    assert stored(first) == {(1, "20240318", "webA"), (4, "20240319", "webA")}
    spark.sql(f"DROP TABLE {first}")
    write_bucketed(orders((5, "20240320", "webA")), "orders", one, "20240320")
    assert stored(first) == {(1, "20240318", "webA"), (4, "20240319", "webA"), (5, "20240320", "webA")}
    write_bucketed(orders((6, "20240321", "webA")), "orders", one)
    assert stored(first) == {(6, "20240321", "webA")}


def test_withdrawn_payment_leaves_the_history(spark):
    schema = "uid bigint, paymoney decimal(20,4), vip_level string, start_time string, dn string"
    one = spark.createDataFrame([(1, Decimal(5), "a", "2024-03-18", "webA")], schema)
    two = spark.createDataFrame([(1, Decimal(7), "a", "2024-03-19", "webA"), (2, Decimal(3), "a", "2024-03-19", "webA")], schema)
    history = merge_history(merge_history(None, one, ["uid", "dn"]), two, ["uid", "dn"], "20240319")
    again = merge_history(history, two.where("uid = 2"), ["uid", "dn"], "20240319")
    assert sorted((r.uid, int(r.paymoney), r.end_time) for r in again.collect()) == [(1, 5, "9999-12-31"), (2, 3, "9999-12-31")]


def test_exactly_one_json_object_is_kept(spark):
    lines = {  # made up for the test
        '{"a":1}{"b":2}': None, '{"a":1},{"b":2}': None, "{'a':1}": None, '{"a":1}],[{"b":2}': None, '{"a":1} x}': None, "[1]": None, "": None,
        '\t{"a":3.5}\t': {"a": "3.5"}, '{"a":{"b":[1,2]}}': {"a": '{"b":[1,2]}'}, "{}": {},
    }
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r[0]: r[1] for r in df.select("line", parse_object(F.col("line"))).collect()} == lines


def test_archived_messages_read_back_unchanged(spark):
    messages = ["plain", "", "a\nb\r\nc", "back\\slash\\n", "\\\\", "\\\n\\", None]  # made up for the test
    df = spark.createDataFrame([(x,) for x in messages], "value string").withColumn("line", escape_breaks(F.col("value")))
    rows = df.select("value", "line", restore_breaks(F.col("line")).alias("back")).collect()
    assert all(r.value == r.back and "\n" not in (r.line or "") and "\r" not in (r.line or "") for r in rows)


def test_unreadable_plays_do_not_distort_watch_time(spark):
    # Made-up plays: one whole, the others with a missing or unreadable time or range.
    play = '{{"uid":1,"cwareid":2,"videoid":3,"chapterid":1,"edutypeid":1,"subjectid":1,"speed":1,"sourceType":"APP","ts":{},"te":{},"ps":{},"pe":{}}}'
    values = [play.format(*x) for x in [(1000, 6000, 0, 5), (1000, "null", 5, 9), ('"n/a"', 3000, 9, 12), (1000, 3000, "null", 20), (2000, 3000, 12, '"x"')]]
    feed = spark.createDataFrame([(i, 0, datetime(2024, 3, 1), v) for i, v in enumerate(values)], FEED_SCHEMA)
    source = folder() + "/feed"
    feed.coalesce(1).write.parquet(source)
    paths = JobPaths(folder())
    stream = spark.readStream.schema(FEED_SCHEMA).parquet(source)  # any streaming source will do
    run_until_drained(start_video_state(spark, stream, paths))
    stored = serving_table(spark, paths, STATE_SCHEMA, KEYS).select("totaltime", "effecttime").collect()
    assert stored == video_state(parse_video(feed)).select("totaltime", "effecttime").collect()
    assert 0 <= stored[0].totaltime < 100
