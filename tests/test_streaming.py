"""Streams resumed from their checkpoints equal the whole-feed result.

Each feed is cut into four files.  The job drains two of them one file per
micro-batch, stops, and is restarted on the same checkpoint after the other
two land; the final serving table must equal the expected-result SQL over the
whole feed, so no message is lost or counted twice.
"""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from learnlytics import expected_sql
from learnlytics.sources.tables import read_table
from learnlytics.streaming import archive, page, quiz, register, video
from learnlytics.streaming.runner import JobPaths, run_until_drained, serving_table
from tests.compare import diff, duck, spark_rows, sql_rows


def land(data_dir, feed, parts=4):
    table = pq.read_table(f"{data_dir}/sf0.01/{feed}.parquet")
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / feed
    folder.mkdir()
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    return folder, chunks


def drop(folder, chunks, idx):
    for i in idx:
        pq.write_table(chunks[i], folder / f"part-{i}.parquet")


def resumed(spark, data_dir, feed, starter):
    folder, chunks = land(data_dir, feed)
    paths = JobPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    drop(folder, chunks, [0, 1])
    run_until_drained(starter(str(folder), paths, max_files_per_trigger=1))
    drop(folder, chunks, [2, 3])
    run_until_drained(starter(str(folder), paths, max_files_per_trigger=1))
    return paths


def check(spark, data_dir, name, actual):
    cols_e, expected = sql_rows(duck(f"{data_dir}/sf0.01"), expected_sql.query(name))
    cols_a, got = spark_rows(actual)
    assert cols_a == cols_e
    assert got == expected, diff(expected, got)


def test_register_jobs_resume(spark, data_dir):
    paths = resumed(spark, data_dir, "register_feed", lambda src, p, **kw: register.start_totals(spark, src, p, **kw))
    check(spark, data_dir, "register_running_total", serving_table(spark, paths, register.TOTAL_SCHEMA))
    paths = resumed(spark, data_dir, "register_feed", lambda src, p, **kw: register.start_sliding(spark, src, p, lateness="7 days", **kw))
    check(spark, data_dir, "register_sliding_count", serving_table(spark, paths, register.SLIDING_SCHEMA, ["window_start", "platform"]))


def test_corrected_questions_leave_the_stored_table(spark, data_dir):
    paths = resumed(spark, data_dir, "quiz_feed", lambda src, p, **kw: quiz.start_wrong_questions(spark, src, p, compact_every=2, **kw))
    state = serving_table(spark, paths, quiz.QUESTION_SCHEMA, quiz.QUESTION_KEYS)
    assert state.where("not wrong").isEmpty()  # the fourth batch ended with a compaction
    check(spark, data_dir, "wrong_question_book", quiz.wrong_view(state))


def test_funnel_stream_stores_its_state_when_totals_are_not_broadcast(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "page_feed"
    value = F.lit('{"last_page_id":"9","page_id":"%s","next_page_id":"9"}')
    # made-up page views: 200 pages, so that most state partitions hold no step page
    pages = spark.range(1, 401).select("id", (F.col("id") % 200 + 1).cast("string").alias("page"))
    rows = pages.select(
        F.col("id").alias("msg_id"), F.lit(0).alias("kpartition"), F.timestamp_seconds("id").alias("arrival"), F.replace(value, F.lit("%s"), F.col("page")).alias("value")
    )
    rows.where("page <> '3'").write.parquet(str(folder))
    paths = JobPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        run_until_drained(page.start_funnel(spark, str(folder), paths))
    finally:
        spark.conf.set(threshold, before)
    got = [tuple(r) for r in serving_table(spark, paths, page.FUNNEL_SCHEMA).orderBy("page_id").collect()]
    assert got == [("1", 2, "100%"), ("2", 2, "100%"), ("3", 0, "0%")]


def test_single_batch_video_effect_time_example(spark):
    # made-up plays from the worked example: totals 165, 170, 140
    plays = spark.createDataFrame(
        [(i, 1, 1, 1, 0, te, ps, pe) for i, (ps, pe, te) in enumerate([(0, 100, 100999), (50, 150, 50000), (150, 160, 10000), (200, 210, 5000)])],
        "msg_id bigint, uid bigint, cwareid bigint, videoid bigint, ts bigint, te bigint, ps bigint, pe bigint",
    ).withColumn("wall", F.expr("(te - ts) div 1000"))
    state = video.video_state(plays).first()
    assert (state.totaltime, state.completetime, state.effecttime) == (165, 170, 140)
    assert video.interval_view(video.video_state(plays)).first().play_interval == "0-160,200-210"


def test_archive_resumes_exactly_once(spark, data_dir):
    folders = {}
    chunks_of = {}
    for feed, topic in [("register_feed", "register_topic"), ("page_feed", "page_topic")]:
        folders[topic], chunks_of[topic] = land(data_dir, feed)
    paths = JobPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for topic in folders:
        drop(folders[topic], chunks_of[topic], [0, 1])
    sources = {t: str(f) for t, f in folders.items()}
    run_until_drained(archive.start_archive(spark, sources, paths, max_files_per_trigger=1))
    for topic in folders:
        drop(folders[topic], chunks_of[topic], [2, 3])
    run_until_drained(archive.start_archive(spark, sources, paths, max_files_per_trigger=1))
    got = archive.read_archive(spark, paths.table)
    con = duck(f"{data_dir}/sf0.01")
    sql = expected_sql.query("raw_log_archive")
    cols_e, expected = sql_rows(con, f"SELECT * FROM ({sql.split(chr(10), 1)[1]}) WHERE topic IN ('register_topic', 'page_topic')")
    cols_a, actual = spark_rows(got)
    assert cols_a == cols_e and actual == expected, diff(expected, actual)
    files = list(Path(paths.table).rglob("*.txt.snappy")) + list(Path(paths.table).rglob("*.snappy"))
    assert files, "archive files are compressed"


def test_sliding_count_drops_only_messages_later_than_allowed(spark):
    import datetime as dt

    import pyarrow as pa

    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "register_feed"
    folder.mkdir()
    arrival = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)

    def write(name, rows):
        # made-up registration lines: uid, platform code, event time
        table = pa.table({
            "msg_id": pa.array([m for m, _ in rows], pa.int64()),
            "kpartition": pa.array([0] * len(rows), pa.int32()),
            "arrival": pa.array([arrival] * len(rows), pa.timestamp("us", tz="UTC")),
            "value": pa.array([v for _, v in rows], pa.string()),
        })
        pq.write_table(table, folder / name)

    # late rows are judged against the watermark of the batch before, so the late one comes third
    write("part-0.parquet", [(1, "7\t1\t2024-03-10 12:00:00"), (2, "8\t2\t2024-03-10 12:00:03")])
    write("part-1.parquet", [(4, "10\t1\t2024-03-10 11:00:00")])
    write("part-2.parquet", [(3, "9\t1\t2024-03-08 12:00:00")])
    # the file source takes files in modification-time order; make that order certain
    import os

    for i in range(3):
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    results = {}
    for lateness in ["1 day", "7 days"]:
        paths = JobPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        run_until_drained(register.start_sliding(spark, str(folder), paths, lateness=lateness, max_files_per_trigger=1))
        table = serving_table(spark, paths, register.SLIDING_SCHEMA, ["window_start", "platform"])
        results[lateness] = table.where("platform = 'PC'").agg(F.sum("num")).first()[0]
    # each message falls in 10 windows; the two-day-late one is dropped only under a one-day lateness
    assert results == {"1 day": 20, "7 days": 30}
