"""Scalar rules on small invented rows, including the worked examples."""

from decimal import Decimal

from pyspark.sql import functions as F

from learnlytics.functions.codes import platform_name, regsource_name, score_band
from learnlytics.functions.ipv4 import ipv4_to_long
from learnlytics.functions.masking import mask_fullname, mask_password, mask_phone
from learnlytics.functions.numbers import mean_half_up, ratio_half_up, wall_seconds, whole_percent
from learnlytics.functions.text import datetime_utc, plain_decimal, utc_day


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_masks(spark):
    # made-up names and phone numbers for the test
    assert one(spark, mask_fullname(F.col("v")), "Wang Fei") == "Wxx"
    assert one(spark, mask_fullname(F.col("v")), "培岚") == "培xx"
    assert one(spark, mask_fullname(F.col("v")), "  Yu") == " xx"
    assert one(spark, mask_fullname(F.col("v")), "") is None
    assert one(spark, mask_fullname(F.col("v")), None) is None
    assert one(spark, mask_password(F.col("v")), "pw1") == "******"
    assert one(spark, mask_password(F.col("v")), None) is None
    assert one(spark, mask_phone(F.col("v")), "13344349472") == "133*****9472"
    assert one(spark, mask_phone(F.col("v")), "3667404") is None
    assert one(spark, mask_phone(F.col("v")), "") is None


def test_codes(spark):
    assert [one(spark, regsource_name(F.col("v")), v) for v in ["1", "2", "3", "4", "5", "", None]] == [
        "PC", "Mobile", "App", "WeChat", "other", "other", "other"]
    assert [one(spark, platform_name(F.col("v")), v) for v in ["1", "2", "3", "9", ""]] == ["PC", "APP", "Other", "Other", "Other"]
    bands = [one(spark, score_band(F.col("v")), v, "v double") for v in [0.0, 20.0, 20.1, 60.0, 100.0, 100.1, -1.0, None]]
    assert bands == ["0-20", "0-20", "20-40", "40-60", "80-100", None, None, None]


def test_decimal_rounding_examples(spark):
    for text, want in [("3.25", "3.3"), ("4.75", "4.8"), ("99.95", "100.0"), ("72.25", "72.3"), ("101", "101.0"), ("-1", "-1.0")]:
        assert one(spark, F.col("v").try_cast("decimal(4,1)"), text) == Decimal(want)
    assert one(spark, plain_decimal(F.col("v")), "12,50") is None
    assert one(spark, plain_decimal(F.col("v")), "19.999") == Decimal("19.9990")


def test_exact_means_and_ratios(spark):
    df = spark.createDataFrame([(Decimal("722.5"), 10, 29, 200), (Decimal("-0.5"), 2, 1, 3)], "s decimal(10,1), n bigint, a bigint, b bigint")
    rows = df.select(
        mean_half_up(F.col("s"), F.col("n"), 1, "decimal(4,1)").alias("m"),
        ratio_half_up(F.col("a"), F.col("b")).alias("r"),
    ).collect()
    assert rows[0]["m"] == Decimal("72.3") and rows[0]["r"] == Decimal("0.15")
    assert rows[1]["m"] == Decimal("-0.3") and rows[1]["r"] == Decimal("0.33")


def test_percent_and_wall_time(spark):
    df = spark.createDataFrame([(1, 8), (0, 1), (1234567, 100), (1, 0)], "a bigint, b bigint")
    assert [r[0] for r in df.select(whole_percent(F.col("a"), F.col("b"))).collect()] == ["12%", "0%", "1,234,567%", "0%"]
    w = spark.createDataFrame([(0, 100999), (1000, 0), (0, 999)], "ts bigint, te bigint")
    assert [r[0] for r in w.select(wall_seconds(F.col("ts"), F.col("te"))).collect()] == [100, -1, 0]


def test_ipv4_and_times(spark):
    assert one(spark, ipv4_to_long(F.col("v")), "10.42.217.41") == 10 * 16777216 + 42 * 65536 + 217 * 256 + 41
    for bad in ["256.1.1.1", "1.2.3", "a.b.c.d", "", None, "1.2.3.4.5"]:
        assert one(spark, ipv4_to_long(F.col("v")), bad) is None
    assert one(spark, datetime_utc(F.col("v")), "2024/03/19 10:00") is None
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        ts = spark.createDataFrame([("2024-03-19 23:30:00",)], "v string").select(datetime_utc(F.col("v")).alias("t"))
        assert ts.select(F.unix_seconds("t")).first()[0] == 1710891000
        assert ts.select(utc_day(F.col("t"))).first()[0] == "20240319"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
