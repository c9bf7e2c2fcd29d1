"""Member wide-table rules on invented rows."""

from decimal import Decimal

from learnlytics.plans import member

MEMBER = "uid bigint, ad_id bigint, birthday string, email string, fullname string, iconurl string, lastlogin string, mailaddr string, memberlevel string, password string, paymoney string, phone string, qq string, register string, regupdatetime string, unitname string, userip string, zipcode string, dt string, dn string"
REGTYPE = "uid bigint, appkey string, appregurl string, bdp_uuid string, createtime string, domain string, isranreg string, regsource string, regsourcename string, websiteid bigint, dt string, dn string"
PAY = "uid bigint, paymoney string, siteid bigint, vip_id bigint, dt string, dn string"
TIER = "vip_id bigint, vip_level string, start_time string, end_time string, last_modify_time string, max_free string, min_free string, next_level string, operator string, dn string"


def build(spark, members, regtypes, payments, tiers):
    # made-up member profiles, channels, payments and tiers for the test
    ads = spark.createDataFrame([(7, "ad-7", "webA")], "adid bigint, adname string, dn string")
    sites = spark.createDataFrame([(1, "Site", "u", 0, "t", "c", "webA")], "siteid bigint, sitename string, siteurl string, delete bigint, createtime string, creator string, dn string")
    return member.build_member_wide(
        spark.createDataFrame(members, MEMBER), spark.createDataFrame(regtypes, REGTYPE), ads, sites,
        spark.createDataFrame(payments, PAY), spark.createDataFrame(tiers, TIER),
    )


def profile(uid, dn="webA", level="1"):
    return (uid, 7, "b", "e", "Axx", "i", "l", "m", level, "******", "0", "p", "q", "r", "u", "n", "ip", "z", "20240319", dn)


def regtype(uid, url, site=1, dn="webA"):
    return (uid, "k", url, "b", "2024-03-19 10:00:00", "-", "1", "1", "PC", site, "20240319", dn)


TIERS = [(1, "gold", "2023-01-01", "2025-01-01", "2024-01-01", "1", "0", "2", "ops", "webA"),
         (1, "gold", "2023-01-01", "2025-01-01", "2024-01-01", "1", "0", "2", "ops", "webA")]


def test_payments_are_lifetime_and_not_multiplied(spark):
    payments = [(1, "10.5", 1, 1, "20240319", "webA"), (1, "2.25", 1, 1, "20240325", "webA"), (1, "12,50", 1, 1, "20240320", "webA")]
    wide = build(spark, [profile(1)], [regtype(1, "a"), regtype(1, "b")], payments, TIERS)
    row = wide.first()
    assert wide.count() == 1
    assert row.paymoney == Decimal("12.7500") and row.appregurl == "a" and row.vip_level == "gold"


def test_report_groups_keep_null_and_underscores(spark):
    members = [profile(1), profile(2), profile(3), profile(4)]
    regtypes = [regtype(1, None), regtype(2, "m_x"), regtype(3, "m_x"), regtype(4, "null")]
    counts = {r.appregurl: r.num for r in member.count_by(build(spark, members, regtypes, [], TIERS), "appregurl").collect()}
    assert counts == {None: 1, "m_x": 2, "null": 1}


def test_large_totals_keep_full_precision(spark):
    payments = [(1, "999999.9999", 1, 1, "20240319", "webA")] * 3
    top = member.top3_payers(build(spark, [profile(1)], [regtype(1, "a")], payments, TIERS)).first()
    assert top.paymoney == Decimal("2999999.9997")
    assert dict(member.top3_payers(build(spark, [profile(1)], [regtype(1, "a")], payments, TIERS)).dtypes)["paymoney"] == "decimal(20,4)"
