"""Daily warehouse jobs: clean, widen and report one load day (or all).

Each layer is written and the next layer reads what was written, as a
warehouse does (tables of one layer are written as concurrent jobs): cleaned tables replace their day's partitions, wide tables
and reports replace theirs, dimension logs replace the whole table, and the
payment history rewrites only the hash parts whose members the day touches.  Each job returns what it wrote: one row per table with
its row count, read back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.operators.history import merge_history
from learnlytics.plans import member, quiz, sales
from learnlytics.session import run_folder
from learnlytics.sinks.parts import PartedTable
from learnlytics.sinks.writers import replace_table, run_concurrently, stage, write_bucketed, write_partitions
from learnlytics.sources.json_logs import quarantine
from learnlytics.sources.tables import read_partitioned, read_table

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("paymoney", T.DecimalType(20, 4)),
        T.StructField("vip_level", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("dn", T.StringType()),
    ]
)


def _summary(spark: SparkSession, written: dict[str, DataFrame]) -> DataFrame:
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def _day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == day)


def _table_path(out: str):
    def path(name: str) -> str:
        return f"{out}/{name}"

    return path


def _reader(spark: SparkSession, out: str, day: str | None):
    def read(name: str) -> DataFrame:
        return _day(read_partitioned(spark, f"{out}/{name}"), day)

    return read


def _writer(df: DataFrame, path: str, day: str | None):
    def task() -> None:
        write_partitions(df, path, day)

    return task


def payment_history(out: str) -> PartedTable:
    """The stored payment history of a member warehouse."""
    return PartedTable(f"{out}/dws_member_zipper", HISTORY_SCHEMA, ["uid", "dn"])


def load_history(history: PartedTable, daily: DataFrame, day: str | None = None) -> list[int]:
    """Merge daily payments; those of ``day`` replace what was stored for it. Returns the parts rewritten."""
    replaced = "false" if day is None else f"translate(start_time, '-', '') = '{day}'"
    daily = stage(daily, "daily_payments")
    return history.merge(daily, lambda stored, rows: merge_history(stored, rows, ["uid", "dn"], day), replaced)


def quarantine_logs(spark: SparkSession, base: str, out: str, logfiles: list[str]) -> DataFrame:
    """Keep the dropped lines of the given dimension logs beside the cleaned tables."""
    lines = read_table(spark, base, "dim_logs").where(F.col("logfile").isin(logfiles))
    replace_table(quarantine(lines), f"{out}/ods_quarantine")
    return read_partitioned(spark, f"{out}/ods_quarantine")


def run_member_day(spark: SparkSession, base: str, out: str, day: str | None = None) -> DataFrame:
    t = _table_path(out)
    cleaned = [
        (member.dwd_member, True), (member.dwd_member_regtype, True), (member.dwd_pcentermempaymoney, True),
        (member.dwd_base_ad, False), (member.dwd_base_website, False), (member.dwd_vip_level, False),
    ]

    def clean_task(build, daily_table):
        def task():
            if daily_table:
                write_partitions(_day(build(spark, base), day), t(build.__name__), day)
            else:
                replace_table(build(spark, base), t(build.__name__), ["dn"])

        return task

    run_concurrently(clean_task(build, daily_table) for build, daily_table in cleaned)

    read = _reader(spark, out, None)
    wide = member.build_member_wide(
        read("dwd_member"), read("dwd_member_regtype"), read("dwd_base_ad"), read("dwd_base_website"),
        read("dwd_pcentermempaymoney"), read("dwd_vip_level"), day=day,
    )
    write_partitions(wide, t("dws_member"), day)

    daily = member.build_daily_pay(read("dwd_pcentermempaymoney"), read("dwd_vip_level"), day)
    history = payment_history(out)
    load_history(history, daily, day)

    dws = _day(read("dws_member"), day)
    reports = {f"ads_register_{dim.replace('_', '')}num": member.count_by(dws, dim) for dim in member.REPORT_DIMENSIONS}
    reports["ads_register_top3memberpay"] = member.top3_payers(dws)
    run_concurrently(_writer(df, t(name), day) for name, df in reports.items())

    names = [
        "dwd_member", "dwd_member_regtype", "dwd_pcentermempaymoney", "dwd_base_ad", "dwd_base_website",
        "dwd_vip_level", "dws_member", *[f"ads_register_{d.replace('_', '')}num" for d in member.REPORT_DIMENSIONS],
        "ads_register_top3memberpay",
    ]
    written = {n: read(n) for n in names}
    written["dws_member_zipper"] = history.read(spark)
    specs = [member.log_specs.BASE_AD, member.log_specs.BASE_WEBSITE, member.log_specs.VIP_LEVEL]
    written["ods_quarantine"] = quarantine_logs(spark, base, out, [s.logfile for s in specs])
    return _summary(spark, written)


QUIZ_DIMENSIONS = [
    "dwd_qz_chapter", "dwd_qz_chapter_list", "dwd_qz_point", "dwd_qz_point_question", "dwd_qz_site_course",
    "dwd_qz_course", "dwd_qz_course_edusubject", "dwd_qz_website", "dwd_qz_major", "dwd_qz_business",
    "dwd_qz_paper_view", "dwd_qz_center_paper", "dwd_qz_paper", "dwd_qz_center", "dwd_qz_question",
    "dwd_qz_question_type",
]


def run_quiz_day(spark: SparkSession, base: str, out: str, day: str | None = None) -> DataFrame:
    t = _table_path(out)
    read = _reader(spark, out, day)
    cleaned = {name: getattr(quiz, name)(spark, base) for name in QUIZ_DIMENSIONS}
    cleaned["dwd_qz_member_paper_question"] = quiz.dwd_qz_member_paper_question(spark, base)
    run_concurrently(_writer(_day(df, day), t(name), day) for name, df in cleaned.items())

    wide_dims = {
        "dws_qz_chapter": quiz.build_chapter_wide(read("dwd_qz_chapter"), read("dwd_qz_chapter_list"), read("dwd_qz_point"), read("dwd_qz_point_question")),
        "dws_qz_course": quiz.build_course_wide(read("dwd_qz_site_course"), read("dwd_qz_course"), read("dwd_qz_course_edusubject")),
        "dws_qz_major": quiz.build_major_wide(read("dwd_qz_major"), read("dwd_qz_website"), read("dwd_qz_business")),
        "dws_qz_paper": quiz.build_paper_wide(read("dwd_qz_paper_view"), read("dwd_qz_center_paper"), read("dwd_qz_center"), read("dwd_qz_paper")),
        "dws_qz_question": quiz.build_question_wide(read("dwd_qz_question"), read("dwd_qz_question_type")),
    }
    run_concurrently(_writer(df, t(name), day) for name, df in wide_dims.items())
    detail = quiz.build_answer_wide(
        read("dwd_qz_member_paper_question"), read("dws_qz_course"), read("dws_qz_chapter"), read("dws_qz_major"),
        read("dws_qz_paper"), read("dws_qz_question"),
    )
    write_partitions(detail, t("dws_user_paper_detail"), day)

    d = read("dws_user_paper_detail")
    reports = {
        "ads_paper_avgtimeandscore": quiz.paper_avg_time_and_score(d),
        "ads_paper_maxdetail": quiz.paper_max_min(d),
        "ads_top3_userdetail": quiz.score_extremes(d, highest=True),
        "ads_low3_userdetail": quiz.score_extremes(d, highest=False),
        "ads_paper_scoresegment_user": quiz.score_segment_users(d),
        "ads_user_paper_detail": quiz.paper_pass_detail(d),
        "ads_user_question_detail": quiz.question_error_detail(d),
    }
    run_concurrently(_writer(df, t(name), day) for name, df in reports.items())
    names = [*QUIZ_DIMENSIONS, "dwd_qz_member_paper_question", "dws_qz_chapter", "dws_qz_course", "dws_qz_major",
             "dws_qz_paper", "dws_qz_question", "dws_user_paper_detail", *reports]
    written = {n: read(n) for n in names}
    written["ods_quarantine"] = quarantine_logs(spark, base, out, [s.logfile for s in quiz.log_specs.QUIZ_SPECS])
    return _summary(spark, written)


def run_sales_day(spark: SparkSession, base: str, out: str, day: str | None = None) -> DataFrame:
    t = _table_path(out)
    read = _reader(spark, out, day)
    cleaned = {name: getattr(sales, name)(spark, base) for name in ("dwd_sale_course", "dwd_course_pay", "dwd_course_shopping_cart")}
    run_concurrently(_writer(_day(df, day), t(name), day) for name, df in cleaned.items())
    cart = write_bucketed(read("dwd_course_shopping_cart"), sales.CART_TABLE, out, day)
    pay = write_bucketed(read("dwd_course_pay"), sales.PAY_TABLE, out, day)
    wide = sales.build_sales_wide_bucketed(spark, cart, pay, read("dwd_sale_course"), day)
    write_partitions(wide, t("dws_salecourse_detail"), day)
    names = ["dwd_sale_course", "dwd_course_pay", "dwd_course_shopping_cart", "dws_salecourse_detail"]
    written = {n: read(n) for n in names}
    written[sales.CART_TABLE] = _day(spark.table(cart), day)
    written[sales.PAY_TABLE] = _day(spark.table(pay), day)
    return _summary(spark, written)


def member_warehouse_day(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return run_member_day(spark, base, run_folder(spark, "member_warehouse"), day)


def quiz_warehouse_day(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return run_quiz_day(spark, base, run_folder(spark, "quiz_warehouse"), day)


def course_sales_day(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return run_sales_day(spark, base, run_folder(spark, "course_sales"), day)
