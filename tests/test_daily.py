"""Daily jobs: written layers, day reruns and history loading order."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from learnlytics.plans import daily, member


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_member_days_one_at_a_time_equal_full_history(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in ["20240320", "20240318", "20240319", "20240319"]:
        summary = {r.table: r.rows for r in daily.run_member_day(spark, base, out, day).collect()}
        assert summary["dws_member"] > 0
    history = daily.payment_history(out).read(spark)
    days = ["20240318", "20240319", "20240320"]
    pay = member.dwd_pcentermempaymoney(spark, base).where(F.col("dt").isin(days))
    expected = member.merge_history(None, member.build_daily_pay(pay, member.dwd_vip_level(spark, base)), ["uid", "dn"])
    assert rows(history) == rows(expected)
    wide = daily.read_partitioned(spark, f"{out}/dws_member").where("dt = '20240319'")
    assert wide.count() == member.dws_member(spark, base, "20240319").count()


def test_history_load_rewrites_only_the_parts_it_touches(spark):
    """Invented payments of 200 members: a day with one payer, its correction and its withdrawal."""
    columns = "uid long, paymoney decimal(20,4), vip_level string, start_time string, end_time string, dn string"

    def day(date, uids, money=5):
        return spark.createDataFrame([(u, Decimal(money), "gold", date, "9999-12-31", "webA") for u in uids], columns)

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    history = daily.payment_history(root)
    assert history.read(spark).count() == 0
    assert len(daily.load_history(history, day("2024-03-18", range(200)), "20240318")) > 50
    first, files = rows(history.read(spark)), set(history.read(spark).inputFiles())

    assert len(daily.load_history(history, day("2024-03-19", [7]), "20240319")) == 1
    assert len(files - set(history.read(spark).inputFiles())) == 1
    of_payer = history.read(spark).where("uid = 7").orderBy("start_time").select("paymoney", "start_time", "end_time")
    assert of_payer.collect() == [
        (Decimal(5), "2024-03-18", "2024-03-19"), (Decimal(10), "2024-03-19", "9999-12-31"),
    ]
    assert history.read(spark).count() == 201
    # The payer was another member after all; then nobody paid that day.
    assert len(daily.load_history(history, day("2024-03-19", [8]), "20240319")) == 2
    assert [r.uid for r in history.read(spark).where("start_time = '2024-03-19'").collect()] == [8]
    daily.load_history(history, day("2024-03-19", []), "20240319")
    assert rows(history.read(spark)) == first
    # A part that loses its last row stays empty.
    alone = daily.payment_history(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    daily.load_history(alone, day("2024-03-19", [7]), "20240319")
    daily.load_history(alone, day("2024-03-19", []), "20240319")
    assert alone.read(spark).count() == 0


def test_quiz_and_sales_days_write_every_layer(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    quiz = {r.table: r.rows for r in daily.run_quiz_day(spark, base, out, "20240319").collect()}
    assert quiz["dws_user_paper_detail"] > 0 and quiz["ads_user_question_detail"] > 0
    again = {r.table: r.rows for r in daily.run_quiz_day(spark, base, out, "20240319").collect()}
    assert again == quiz
    sales = {r.table: r.rows for r in daily.run_sales_day(spark, base, out, "20240319").collect()}
    assert sales["dws_salecourse_detail"] >= sales["dwd_course_shopping_cart"] > 0


def test_daily_jobs_over_all_days_equal_standalone_queries(spark, data_dir):
    from collections import Counter

    from learnlytics.plans import quiz, sales
    from learnlytics.sources.tables import read_partitioned

    base = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    daily.run_member_day(spark, base, f"{out}/member")
    daily.run_quiz_day(spark, base, f"{out}/quiz")
    daily.run_sales_day(spark, base, f"{out}/sales")
    pairs = [
        (f"{out}/member/dws_member", member.dws_member(spark, base)),
        (f"{out}/member/ads_register_top3memberpay", member.top3_payers(member.dws_member(spark, base))),
        (f"{out}/quiz/dws_user_paper_detail", quiz.dws_user_paper_detail(spark, base)),
        (f"{out}/quiz/ads_user_question_detail", quiz.question_error_detail(quiz.dws_user_paper_detail(spark, base))),
        (f"{out}/sales/dws_salecourse_detail", sales.dws_salecourse_detail(spark, base)),
    ]
    for path, expected in pairs:
        written = read_partitioned(spark, path).select(*expected.columns)
        assert written.dtypes == expected.dtypes, path
        assert Counter(map(tuple, written.collect())) == Counter(map(tuple, expected.collect())), path


def test_reload_of_sales_without_a_tenant(spark, data_dir):
    """The day's wide table follows the inputs when a tenant's orders are withdrawn."""
    base, fewer, out = f"{data_dir}/odd", tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("cart_lines", "course_payments", "dim_logs"):
        rows = spark.read.parquet(f"{base}/{table}.parquet")
        (rows if table == "dim_logs" else rows.where("dn <> 'webB'")).write.parquet(f"{fewer}/{table}.parquet")
    for day in ("20240318", "20240319"):
        daily.run_sales_day(spark, base, out, day)
    before = daily.read_partitioned(spark, f"{out}/dws_salecourse_detail").groupBy("dt", "dn").count()
    before = {(r.dt, r.dn): r["count"] for r in before.collect()}
    daily.run_sales_day(spark, fewer, out, "20240319")
    after = daily.read_partitioned(spark, f"{out}/dws_salecourse_detail").groupBy("dt", "dn").count()
    assert {(r.dt, r.dn): r["count"] for r in after.collect()} == {k: n for k, n in before.items() if k != ("20240319", "webB")}
    assert ("20240319", "webB") in before
