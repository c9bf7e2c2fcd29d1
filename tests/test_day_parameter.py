"""A single load day built on its own equals that day's rows of the all-days build."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnlytics.plans import member, quiz, sales

DAY_QUERIES = [
    (member.dws_member, "20240319", "dt"),
    (member.dws_member_api, "20240325", "dt"),
    (member.member_daily_pay, "20240319", "start_time"),
    (member.ads_register_top3memberpay, "20240320", "dt"),
    (member.ads_register_regsourcenamenum, "20240320", "dt"),
    (quiz.dws_user_paper_detail, "20240319", "dt"),
    (quiz.ads_top3_userdetail, "20240318", "dt"),
    (quiz.ads_paper_scoresegment_user, "20240320", "dt"),
    (quiz.ads_user_paper_detail, "20240319", "dt"),
    (sales.dws_salecourse_detail, "20240319", "dt"),
    (sales.salecourse_salted, "20240320", "dt"),
    (sales.course_sales_summary, "20240318", "dt"),
]


def _day_value(column: str, day: str) -> str:
    return day if column == "dt" else f"{day[:4]}-{day[4:6]}-{day[6:]}"


@pytest.mark.parametrize("build,day,column", DAY_QUERIES, ids=lambda v: getattr(v, "__name__", str(v)))
def test_one_day_equals_all_days_filtered(spark, data_dir, build, day, column):
    base = f"{data_dir}/odd"
    one = Counter(map(tuple, build(spark, base, day).collect()))
    every = Counter(map(tuple, build(spark, base).where(F.col(column) == _day_value(column, day)).collect()))
    assert one and one == every
