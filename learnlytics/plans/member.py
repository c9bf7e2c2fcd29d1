"""Member warehouse: cleaned member tables, the member wide table, payment
history and the registration reports.

Day-parameterised builders take ``day`` (a ``yyyyMMdd`` load day); ``None``
builds every day at once, each row keyed by its own ``dt``, which is what a
backfill of all days produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.codes import regsource_name
from learnlytics.functions.masking import mask_fullname, mask_password, mask_phone
from learnlytics.functions.text import dt_to_date_text, plain_decimal
from learnlytics.operators.cleaning import clean_log
from learnlytics.operators.history import OPEN_END, merge_history
from learnlytics.operators.least import least_rows, least_struct
from learnlytics.operators.topn import top_n_rows
from learnlytics.plans import log_specs
from learnlytics.sources.tables import read_table

MEMBER_COLUMNS = [
    "uid", "ad_id", "birthday", "email", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel",
    "password", "paymoney", "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode",
    "dt", "dn",
]
REGTYPE_COLUMNS = [
    "uid", "appkey", "appregurl", "bdp_uuid", "createtime", "domain", "isranreg", "regsource",
    "regsourcename", "websiteid", "dt", "dn",
]
TIER_COLUMNS = [
    "vip_id", "vip_level", "start_time", "end_time", "last_modify_time", "max_free", "min_free",
    "next_level", "operator", "dn",
]


def _on_day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == day)


# ---------------------------------------------------------------- cleaning


def clean_members(members: DataFrame) -> DataFrame:
    """Member profiles with name, password and phone masked; null ad_id is 0."""
    return members.select(
        "uid",
        F.coalesce("ad_id", F.lit(0).cast("bigint")).alias("ad_id"),
        "birthday", "email",
        mask_fullname(F.col("fullname")).alias("fullname"),
        "iconurl", "lastlogin", "mailaddr", "memberlevel",
        mask_password(F.col("password")).alias("password"),
        "paymoney",
        mask_phone(F.col("phone")).alias("phone"),
        "qq", "register", "regupdatetime", "unitname", "userip", "zipcode", "dt", "dn",
    )


def clean_regtypes(regtypes: DataFrame) -> DataFrame:
    """Registration channels with the channel code decoded; null site is 0."""
    return regtypes.select(
        "uid", "appkey", "appregurl", "bdp_uuid", "createtime", "domain", "isranreg", "regsource",
        regsource_name(F.col("regsource")).alias("regsourcename"),
        F.coalesce("websiteid", F.lit(0).cast("bigint")).alias("websiteid"),
        "dt", "dn",
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Member payments, amount text passed through; null site or tier is 0."""
    zero = F.lit(0).cast("bigint")
    return payments.select(
        "uid", "paymoney",
        F.coalesce("siteid", zero).alias("siteid"),
        F.coalesce("vip_id", zero).alias("vip_id"),
        "dt", "dn",
    )


def dwd_member(spark: SparkSession, base: str) -> DataFrame:
    return clean_members(read_table(spark, base, "members"))


def dwd_member_regtype(spark: SparkSession, base: str) -> DataFrame:
    return clean_regtypes(read_table(spark, base, "member_regtypes"))


def dwd_pcentermempaymoney(spark: SparkSession, base: str) -> DataFrame:
    return clean_payments(read_table(spark, base, "member_payments"))


def dwd_base_ad(spark: SparkSession, base: str) -> DataFrame:
    return clean_log(read_table(spark, base, "dim_logs"), log_specs.BASE_AD)


def dwd_base_website(spark: SparkSession, base: str) -> DataFrame:
    return clean_log(read_table(spark, base, "dim_logs"), log_specs.BASE_WEBSITE)


def dwd_vip_level(spark: SparkSession, base: str) -> DataFrame:
    return clean_log(read_table(spark, base, "dim_logs"), log_specs.VIP_LEVEL)


# -------------------------------------------------------------- wide table


def _money(c: str = "paymoney"):
    return plain_decimal(F.col(c), "decimal(10,4)")


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Per (vip_id, dn): the max/min tier attributes and the least tier row.

    Collapsing repeated tier rows first means a payment joins at most one row,
    so summing payments afterwards cannot double count.
    """
    return tiers.groupBy("vip_id", "dn").agg(
        F.max("vip_level").alias("t_max_level"),
        F.max("end_time").alias("t_max_end"),
        F.max("last_modify_time").alias("t_max_modify"),
        F.max("next_level").alias("t_max_next"),
        F.min("start_time").alias("t_min_start"),
        least_struct(TIER_COLUMNS).alias("t_least"),
    )


def member_payment_summary(payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per (uid, dn), over every day: lifetime payment sum and VIP attributes.

    Payments are first summed per member and tier, in a hash aggregate; only
    these sums meet the tiers' texts.
    """
    sums = payments.groupBy("uid", "dn", "vip_id").agg(F.sum(_money()).alias("paymoney"))
    return sums.join(tier_summary(tiers), ["vip_id", "dn"], "left").groupBy("uid", "dn").agg(
        F.sum("paymoney").alias("paymoney"),
        F.max("t_max_level").alias("vip_level"),
        F.min("t_min_start").alias("vip_start_time"),
        F.max("t_max_end").alias("vip_end_time"),
        F.max("t_max_modify").alias("vip_last_modify_time"),
        F.max("t_max_next").alias("vip_next_level_max"),
        F.min("t_least").alias("t_least"),
    )


def build_member_wide(
    members: DataFrame,
    regtypes: DataFrame,
    ads: DataFrame,
    sites: DataFrame,
    payments: DataFrame,
    tiers: DataFrame,
    day: str | None = None,
    typed: bool = False,
) -> DataFrame:
    """The member wide table from cleaned inputs.

    One row per (uid, dn, dt) of the day's members.  Member, channel, advert
    and site columns come from least rows; payments are lifetime.  Every input
    is reduced to one row per join key before joining, so no fan-out can
    multiply amounts.  All member-keyed inputs are hash partitioned on
    (uid, dn), which lets the three-way join run without re-shuffling.
    ``typed`` gives the API variant: no domain, 0 for a missing total, and
    vip_next_level from the least tier.
    """
    day_members = _on_day(members, day).repartition("uid", "dn")
    m = least_rows(day_members, ["uid", "dn", "dt"], MEMBER_COLUMNS)
    r = least_rows(regtypes, ["uid", "dn"], REGTYPE_COLUMNS).withColumnRenamed("createtime", "reg_createtime")
    a = least_rows(ads, ["adid", "dn"]).withColumnRenamed("adid", "ad_id")
    s = least_rows(sites, ["siteid", "dn"]).select(
        F.col("siteid").alias("websiteid"), "dn", F.col("siteid").alias("site_siteid"), "sitename", "siteurl",
        F.col("delete").alias("site_delete"), F.col("createtime").alias("site_createtime"),
        F.col("creator").alias("site_creator"),
    )
    p = member_payment_summary(payments, tiers)

    by_member = m.drop("paymoney").join(r.drop("dt"), ["uid", "dn"], "left").join(p, ["uid", "dn"], "left")
    wide = by_member.join(a, ["ad_id", "dn"], "left").join(s, ["websiteid", "dn"], "left")
    least_tier = F.col("t_least")
    paymoney = F.col("paymoney").cast("decimal(20,4)")
    cols = [
        "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password",
        (F.coalesce(paymoney, F.lit(0).cast("decimal(20,4)")) if typed else paymoney).alias("paymoney"),
        "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode",
        "appkey", "appregurl", "bdp_uuid", "reg_createtime",
    ]
    if not typed:
        cols.append("domain")
    cols += [
        "isranreg", "regsource", "regsourcename", "adname",
        F.col("site_siteid").alias("siteid"), "sitename", "siteurl", "site_delete", "site_createtime",
        "site_creator",
        least_tier["vip_id"].alias("vip_id"), "vip_level", "vip_start_time", "vip_end_time",
        "vip_last_modify_time",
        least_tier["max_free"].alias("vip_max_free"), least_tier["min_free"].alias("vip_min_free"),
        (least_tier["next_level"] if typed else F.col("vip_next_level_max")).alias("vip_next_level"),
        least_tier["operator"].alias("vip_operator"),
        "dt", "dn",
    ]
    return wide.select(*cols)


def _member_inputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {
        "members": dwd_member(spark, base),
        "regtypes": dwd_member_regtype(spark, base),
        "ads": dwd_base_ad(spark, base),
        "sites": dwd_base_website(spark, base),
        "payments": dwd_pcentermempaymoney(spark, base),
        "tiers": dwd_vip_level(spark, base),
    }


def dws_member(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_member_wide(**_member_inputs(spark, base), day=day)


def dws_member_api(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_member_wide(**_member_inputs(spark, base), day=day, typed=True)


# ----------------------------------------------------------- payment history


def build_daily_pay(payments: DataFrame, tiers: DataFrame, day: str | None = None) -> DataFrame:
    """Per (uid, dn) and paying day: the day's total and highest VIP level.

    Payments inner-join tier rows, so a payment counts once per matching tier
    row.  ``start_time`` is the day as yyyy-MM-dd and the range is open.
    """
    day_pay = _on_day(payments, day).join(tiers.select("vip_id", "dn", "vip_level"), ["vip_id", "dn"])
    return day_pay.groupBy("uid", "dn", "dt").agg(
        F.sum(_money()).cast("decimal(20,4)").alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
    ).select(
        "uid", "paymoney", "vip_level",
        dt_to_date_text(F.col("dt")).alias("start_time"),
        F.lit(OPEN_END).alias("end_time"),
        "dn",
    )


def member_daily_pay(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_daily_pay(dwd_pcentermempaymoney(spark, base), dwd_vip_level(spark, base), day)


def dws_member_zipper(spark: SparkSession, base: str) -> DataFrame:
    """The history after loading every payment day into an empty history."""
    daily = member_daily_pay(spark, base)
    return merge_history(None, daily, keys=["uid", "dn"])


def valid_on(history: DataFrame, day: str) -> DataFrame:
    """The history row of each member that holds on ``day`` (yyyy-MM-dd); a range includes its first day, not its last."""
    return history.where((F.col("start_time") <= day) & (F.col("end_time") > day)).withColumn("as_of", F.lit(day))


def member_history_as_of(spark: SparkSession, base: str, day: str = "2024-03-18") -> DataFrame:
    """What each member had paid, and their VIP level, as of a day."""
    return valid_on(dws_member_zipper(spark, base), day)


# ------------------------------------------------------------------ reports

REPORT_DIMENSIONS = ("appregurl", "sitename", "regsourcename", "adname", "memberlevel", "vip_level")


def count_by(wide: DataFrame, dimension: str) -> DataFrame:
    """Members per (dimension, dt, dn); NULL is a group of its own."""
    return wide.groupBy(dimension, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(
        dimension, "num", "dt", "dn"
    )


def top3_payers(wide: DataFrame) -> DataFrame:
    """Top three payers per (dt, dn, memberlevel): paymoney desc, NULL last, uid."""
    ranked = top_n_rows(
        wide,
        partition=["dt", "dn", "memberlevel"],
        order=[F.col("paymoney").desc_nulls_last(), F.col("uid").asc()],
        n=3,
        rank_col="rownum",
    )
    return ranked.select(
        "uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename", "vip_level",
        "paymoney", "rownum", "dt", "dn",
    )


def _report(dimension: str):
    def report(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
        return count_by(dws_member(spark, base, day), dimension)

    report.__name__ = f"ads_register_{dimension.replace('_', '')}num"
    report.__doc__ = f"Count of the day's registered members per {dimension} and tenant."
    return report


ads_register_appregurlnum = _report("appregurl")
ads_register_sitenamenum = _report("sitename")
ads_register_regsourcenamenum = _report("regsourcename")
ads_register_adnamenum = _report("adname")
ads_register_memberlevelnum = _report("memberlevel")
ads_register_viplevelnum = _report("vip_level")


def ads_register_top3memberpay(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Top three payers, listed by day, tenant, level and rank."""
    return top3_payers(dws_member(spark, base, day)).orderBy("dt", "dn", F.col("memberlevel").asc_nulls_first(), "rownum")
