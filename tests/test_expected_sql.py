"""Every query with expected-result SQL returns exactly the SQL's rows."""

import pytest

from learnlytics import expected_sql
from learnlytics.plans import learners, member, quiz, sales
from learnlytics.sources.json_logs import line_quality_query, line_quarantine_query
from learnlytics.streaming import archive, page, quiz as quiz_stream, register, video
from tests.compare import diff, duck, spark_rows, sql_rows

QUERIES = {
    "ods_line_quality": line_quality_query,
    "ods_line_quarantine": line_quarantine_query,
    **{n: getattr(member, n) for n in [
        "dwd_member", "dwd_member_regtype", "dwd_base_ad", "dwd_base_website", "dwd_pcentermempaymoney", "dwd_vip_level",
        "dws_member", "dws_member_api", "member_daily_pay", "dws_member_zipper", "member_history_as_of", "ads_register_appregurlnum",
        "ads_register_sitenamenum", "ads_register_regsourcenamenum", "ads_register_adnamenum",
        "ads_register_memberlevelnum", "ads_register_viplevelnum", "ads_register_top3memberpay"]},
    **{n: getattr(quiz, n) for n in dir(quiz) if n.startswith(("dwd_qz", "dws_", "ads_"))},
    **{n: getattr(sales, n) for n in [
        "dwd_sale_course", "dwd_course_pay", "dwd_course_shopping_cart", "dwd_course_pay_cluster",
        "dwd_course_shopping_cart_cluster", "dws_salecourse_detail", "salecourse_salted", "salecourse_broadcast",
        "salecourse_bucketed", "course_cart_counts", "course_sales_summary", "order_payment_reconciliation"]},
    "courseware_recommendation": learners.courseware_recommendation,
    "cohort_retention": learners.cohort_retention,
    "register_sliding_count": register.register_sliding_count,
    "register_running_total": register.register_running_total,
    "qz_point_history": quiz_stream.qz_point_history,
    "qz_point_mastery": quiz_stream.qz_point_mastery,
    "wrong_question_book": quiz_stream.wrong_question_book,
    "page_jump_count": page.page_jump_count,
    "page_conversion_rate": page.page_conversion_rate,
    "province_click_count": page.province_click_count,
    "province_top3": page.province_top3,
    "page_ip_province": page.page_ip_province,
    "video_interval_merge": video.video_interval_merge,
    "video_learn_detail": video.video_learn_detail,
    "chapter_learn_detail": video.chapter_learn_detail,
    "cwareid_learn_detail": video.cwareid_learn_detail,
    "edutype_learn_detail": video.edutype_learn_detail,
    "sourcetype_learn_detail": video.sourcetype_learn_detail,
    "subject_learn_detail": video.subject_learn_detail,
    "raw_log_archive": archive.raw_log_archive,
}

SQL = expected_sql.all_queries()


def test_every_statement_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_expected_sql(spark, data_dir, name, scale):
    base = f"{data_dir}/{scale}"
    cols_e, expected = sql_rows(duck(base), SQL[name])
    cols_a, actual = spark_rows(QUERIES[name](spark, base))
    assert cols_a == cols_e
    assert actual == expected, diff(expected, actual)
