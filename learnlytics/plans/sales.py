"""Course sales warehouse: catalogue, cart lines, order payments and the
course sales wide table.

The wide table keeps every cart line of a day, with its catalogue course and
its payment if any.  One course holds about a third of the cart lines, so
the course join is offered four ways that return the same rows: Spark's own
choice, a salted shuffle join, a size-checked broadcast, and a join of
tables stored bucketed on ``orderid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.text import datetime_utc, plain_decimal
from learnlytics.operators.cleaning import clean_log
from learnlytics.operators.counting import two_stage_count
from learnlytics.operators.joins import broadcast_left_join, salted_left_join
from learnlytics.plans import log_specs
from learnlytics.session import run_folder
from learnlytics.sinks.writers import read_bucketed, write_bucketed
from learnlytics.sources.tables import read_table

DAY_KEYS = ["dt", "dn"]
SALT_VALUES = 100
CART_TABLE = "dwd_course_shopping_cart_cluster"
PAY_TABLE = "dwd_course_pay_cluster"

WIDE_COLUMNS = [
    "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername", "edusubjectid",
    "edusubjectname", "teacherid", "teachername", "coursemanager", "money", "orderid", "cart_discount",
    "sellmoney", "cart_createtime", "pay_discount", "paymoney", "pay_createtime", "dt", "dn",
]


def _on_day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == day)


# ---------------------------------------------------------------- cleaning


def clean_course_payments(payments: DataFrame) -> DataFrame:
    return payments.select(
        "orderid",
        plain_decimal(F.col("discount")).alias("discount"),
        plain_decimal(F.col("paymoney")).alias("paymoney"),
        datetime_utc(F.col("createtime")).alias("createtime"),
        "dt", "dn",
    )


def clean_cart_lines(cart: DataFrame) -> DataFrame:
    return cart.select(
        "courseid", "orderid", "coursename",
        plain_decimal(F.col("discount")).alias("discount"),
        plain_decimal(F.col("sellmoney")).alias("sellmoney"),
        datetime_utc(F.col("createtime")).alias("createtime"),
        "dt", "dn",
    )


def dwd_sale_course(spark: SparkSession, base: str) -> DataFrame:
    return clean_log(read_table(spark, base, "dim_logs"), log_specs.SALE_COURSE)


def dwd_course_pay(spark: SparkSession, base: str) -> DataFrame:
    return clean_course_payments(read_table(spark, base, "course_payments"))


def dwd_course_shopping_cart(spark: SparkSession, base: str) -> DataFrame:
    return clean_cart_lines(read_table(spark, base, "cart_lines"))


def store_bucketed_sales(spark: SparkSession, base: str, folder: str | None = None) -> tuple[str, str]:
    """Write the cleaned cart and payment tables bucketed on ``orderid``; returns their names."""
    folder = folder or run_folder(spark, "sales_buckets")
    return write_bucketed(dwd_course_shopping_cart(spark, base), CART_TABLE, folder), write_bucketed(dwd_course_pay(spark, base), PAY_TABLE, folder)


def dwd_course_pay_cluster(spark: SparkSession, base: str) -> DataFrame:
    return read_bucketed(spark, write_bucketed(dwd_course_pay(spark, base), PAY_TABLE, run_folder(spark, "sales_buckets")))


def dwd_course_shopping_cart_cluster(spark: SparkSession, base: str) -> DataFrame:
    return read_bucketed(spark, write_bucketed(dwd_course_shopping_cart(spark, base), CART_TABLE, run_folder(spark, "sales_buckets")))


# -------------------------------------------------------------- wide table


def _cart_side(cart: DataFrame) -> DataFrame:
    return cart.select(
        "courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
        F.col("createtime").alias("cart_createtime"), *DAY_KEYS,
    )


def _catalogue_side(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(
        "courseid", "coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername",
        "edusubjectid", "edusubjectname", "teacherid", "teachername", "coursemanager", "money", *DAY_KEYS,
    )


def _pay_side(pay: DataFrame) -> DataFrame:
    return pay.select(
        "orderid", F.col("discount").alias("pay_discount"), "paymoney",
        F.col("createtime").alias("pay_createtime"), *DAY_KEYS,
    )


def build_sales_wide(
    cart: DataFrame, catalogue: DataFrame, pay: DataFrame, day: str | None = None, strategy: str = "auto"
) -> DataFrame:
    """Every cart line of the day with its course and payment, if any.

    ``strategy`` picks the course join: ``auto`` (Spark decides by size),
    ``merge`` (shuffle sort-merge join), ``salted`` (hot course spread over
    100 salts) or ``broadcast`` (size-checked).  All give the same multiset
    of rows.
    """
    c = _cart_side(_on_day(cart, day))
    k = _catalogue_side(_on_day(catalogue, day))
    keys = ["courseid", *DAY_KEYS]
    if strategy == "auto":
        with_course = c.join(k, keys, "left")
    elif strategy == "merge":
        with_course = c.join(k.hint("merge"), keys, "left")
    elif strategy == "salted":
        with_course = salted_left_join(c, k, keys, SALT_VALUES)
    elif strategy == "broadcast":
        with_course = broadcast_left_join(c, k, keys)
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    wide = with_course.join(_pay_side(_on_day(pay, day)), ["orderid", *DAY_KEYS], "left")
    return wide.select(*WIDE_COLUMNS)


def build_sales_wide_bucketed(
    spark: SparkSession, cart_table: str, pay_table: str, catalogue: DataFrame, day: str | None = None
) -> DataFrame:
    """The wide table from tables bucketed on ``orderid``.

    The cart-payment join runs bucket against bucket with no exchange: its only
    join key is ``orderid``; day and tenant are compared as bounds.
    """
    cart = _cart_side(_on_day(read_bucketed(spark, cart_table), day))
    pay = _pay_side(_on_day(read_bucketed(spark, pay_table), day))
    pay = pay.withColumnsRenamed({c: f"pay_{c}" for c in ("orderid", *DAY_KEYS)})
    same = F.col("orderid") == F.col("pay_orderid")
    for c in DAY_KEYS:
        same &= F.col(c).between(F.col(f"pay_{c}"), F.col(f"pay_{c}"))
    with_pay = cart.join(pay.hint("merge"), same, "left").drop("pay_orderid", *[f"pay_{c}" for c in DAY_KEYS])
    wide = with_pay.join(_catalogue_side(_on_day(catalogue, day)), ["courseid", *DAY_KEYS], "left")
    return wide.select(*WIDE_COLUMNS)


def _sales_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return dwd_course_shopping_cart(spark, base), dwd_sale_course(spark, base), dwd_course_pay(spark, base)


def dws_salecourse_detail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_sales_wide(*_sales_inputs(spark, base), day=day)


def salecourse_salted(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_sales_wide(*_sales_inputs(spark, base), day=day, strategy="salted")


def salecourse_broadcast(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_sales_wide(*_sales_inputs(spark, base), day=day, strategy="broadcast")


def salecourse_bucketed(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    cart_table, pay_table = store_bucketed_sales(spark, base)
    return build_sales_wide_bucketed(spark, cart_table, pay_table, dwd_sale_course(spark, base), day)


def course_cart_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cart lines per (courseid, dt, dn), counted in two salted stages."""
    cart = read_table(spark, base, "cart_lines").select("courseid", "orderid", "dt", "dn", "createtime")
    counts = two_stage_count(cart, ["courseid", "dt", "dn"], out="lines")
    return counts.select("courseid", "dt", "dn", "lines")


def sales_summary(cart: DataFrame, pay: DataFrame, day: str | None = None) -> DataFrame:
    """Per (courseid, dt, dn): cart lines, lines whose order has a payment that day, and their money.

    Payments are reduced to distinct paid orders first, so an order paid
    twice still counts its lines once; the per-course totals combine
    map-side, so the hot course costs no single task more than its share.
    """
    paid = _on_day(pay, day).select("orderid", *DAY_KEYS).distinct().withColumn("_paid", F.lit(True))
    lines = _on_day(cart, day).join(paid, ["orderid", *DAY_KEYS], "left")
    is_paid = F.coalesce(F.col("_paid"), F.lit(False))
    return lines.groupBy("courseid", *DAY_KEYS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_paid).alias("paid_lines"),
        F.sum("sellmoney").cast("decimal(20,4)").alias("sellmoney"),
        F.sum(F.when(is_paid, F.col("sellmoney"))).cast("decimal(20,4)").alias("paid_sellmoney"),
    ).select("courseid", "dt", "dn", "lines", "paid_lines", "sellmoney", "paid_sellmoney")


def course_sales_summary(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return sales_summary(dwd_course_shopping_cart(spark, base), dwd_course_pay(spark, base), day)


# ----------------------------------------------------------- reconciliation


def _order_totals(rows: DataFrame, amount: str, prefix: str, total: str) -> DataFrame:
    """Rows and money per (orderid, dn); no total if any amount is unreadable.

    Rows equal in every column are log copies. Dealing them out by order first
    lets copies, totals and the later join share one shuffle.
    """
    distinct = rows.repartition("orderid", "dn").distinct()
    money = plain_decimal(F.col(amount))
    return distinct.groupBy("orderid", "dn").agg(
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
        F.when(F.count(money) == F.count(F.lit(1)), F.sum(money)).cast("decimal(20,4)").alias(total),
    )


def reconcile_orders(cart: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's cart lines against its payments, over all days."""
    carts = _order_totals(cart, "sellmoney", "cart", "cart_total")
    paid = _order_totals(payments, "paymoney", "payment", "paid_total")
    difference = F.col("difference")
    status = (
        F.when(F.col("cart_rows") == 0, "no cart")
        .when(F.col("payment_rows") == 0, "unpaid")
        .when(difference.isNull(), "unknown")
        .when(difference == 0, "paid")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return carts.join(paid, ["orderid", "dn"], "full").select(
        "orderid", "dn",
        F.coalesce("cart_rows", F.lit(0).cast("long")).alias("cart_rows"), "cart_total",
        F.coalesce("payment_rows", F.lit(0).cast("long")).alias("payment_rows"), "paid_total",
        (F.col("paid_total") - F.col("cart_total")).cast("decimal(20,4)").alias("difference"),
    ).withColumn("status", status)


def order_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Flags orders that are unpaid, underpaid, overpaid or have no cart line."""
    return reconcile_orders(read_table(spark, base, "cart_lines"), read_table(spark, base, "course_payments"))


# ------------------------------------------------------------ teacher income


def income_by_teacher(cart: DataFrame, payments: DataFrame, catalogue: DataFrame) -> DataFrame:
    """What was paid for each order, divided among its cart lines by price and summed up per teacher.

    Orders without a payment, with an unreadable amount or without a price above 0 are left
    out. Lines without a catalogue course, or whose course names no teacher, belong to the
    NULL teacher. Lines are first summed per teacher and order, so distinct orders are then counted
    like rows, and the best-selling teacher's are combined before they are shuffled.
    """
    carts = _order_totals(cart, "sellmoney", "cart", "cart_total")
    paid = _order_totals(payments, "paymoney", "payment", "paid_total")
    orders = carts.where("cart_total > 0").join(paid.where("paid_total is not null"), ["orderid", "dn"])
    share = orders.select("orderid", "dn", (F.col("paid_total").cast("double") / F.col("cart_total").cast("double")).alias("paid_share"))
    teachers = catalogue.groupBy("courseid", *DAY_KEYS).agg(F.min("teacherid").alias("teacherid"))
    lines = cart.repartition("orderid", "dn").distinct().join(share, ["orderid", "dn"]).join(teachers, ["courseid", *DAY_KEYS], "left")
    income = plain_decimal(F.col("sellmoney")).cast("double") * F.col("paid_share")
    per_order = lines.groupBy("teacherid", "dn", "orderid").agg(F.count("*").alias("cart_rows"), F.sum(income).alias("income"))
    return per_order.groupBy("teacherid", "dn").agg(F.count("*").alias("orders"), F.sum("cart_rows").alias("cart_rows"), F.sum("income").alias("income"))


def teacher_income(spark: SparkSession, base: str) -> DataFrame:
    """Each teacher's part of what was paid, over all days."""
    return income_by_teacher(read_table(spark, base, "cart_lines"), read_table(spark, base, "course_payments"), dwd_sale_course(spark, base))
