"""Worked examples of the reports and stream figures, on invented rows."""

from decimal import Decimal

from learnlytics.plans import quiz
from learnlytics.streaming import page
from learnlytics.streaming import quiz as quiz_stream


def test_pass_rate_example(spark):
    # made-up answer rows of one paper view
    scores = ["0", "20", "20.1", "60", "60.1", "100", "101", "-1", None]
    rows = [(7, "Mock exam 7", None if s is None else Decimal(s), "20240319", "webA") for s in scores]
    detail = spark.createDataFrame(rows, "paperviewid bigint, paperviewname string, score decimal(4,1), dt string, dn string")
    out = quiz.paper_pass_detail(detail).first()
    assert (out.unpasscount, out.passcount, out.rate) == (4, 3, Decimal("0.43"))


def test_mastery_example(spark):
    # made-up quiz messages of one user, course and point: (question, istrue)
    values = [f"1001\t3\t9\t{q}\t{t}\t2024-03-0{i + 1} 10:00:00" for i, (q, t) in enumerate([(1, 1), (1, 0), (2, 1), (3, 1)])]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")
    row = quiz_stream.mastery_view(quiz_stream.point_state(feed)).first()
    assert (row.qz_sum, row.qz_count, row.qz_istrue, row.correct_rate) == (4, 3, 3, 0.75)
    assert abs(row.mastery_rate - 0.075) < 1e-12
    assert (row.createtime, row.updatetime) == ("2024-03-01 10:00:00", "2024-03-04 10:00:00")
    history = quiz_stream.history_view(quiz_stream.point_state(feed)).first()
    assert history.questionids == "1,2,3"


def test_funnel_example(spark):
    counts = spark.createDataFrame([("1", 8), ("2", 1), ("9", 5)], "page_id string, num bigint")
    got = [(r.page_id, r.num, r.jump_rate) for r in page.funnel(counts).collect()]
    assert got == [("1", 8, "100%"), ("2", 1, "12%"), ("3", 0, "0%")]


def test_quiz_lines_need_six_integer_fields(spark):
    # made-up raw quiz lines, some malformed on purpose
    values = ["1\t2\t3\t4\t1\t2024-03-01 00:00:00\t\t", "1\t2\t3\tx\t1\t2024-03-01 00:00:00", "1\t2\t3\t4\t1", "1\t2\t3\t4\t\t2024-03-01 00:00:00"]
    feed = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id bigint, value string")
    from learnlytics.streaming.parsing import parse_quiz

    rows = parse_quiz(feed).collect()
    assert [(r.msg_id, r.istrue) for r in rows] == [(0, "1"), (3, "")]


def test_publish_round_trip(spark, data_dir):
    from collections import Counter

    from learnlytics.sources.tables import read_table
    from learnlytics.streaming import publish
    from learnlytics.streaming.feeds import TOPICS

    base = f"{data_dir}/odd"
    messages = publish.publish_topic_replay(spark, base)
    assert messages.columns == ["topic", "key", "value"]
    assert messages.where("key IS NOT NULL").count() == 0
    got = Counter((r.topic, r.value) for r in messages.collect())
    want = Counter((topic, r.value) for feed, topic in TOPICS.items() for r in read_table(spark, base, feed).collect())
    assert got == want


def test_sales_summary_counts_paid_lines_once(spark):
    from learnlytics.plans import sales

    # made-up cart lines and payments: order 1 paid twice, order 2 unpaid, order 3 paid the next day
    cart = spark.createDataFrame(
        [(42, 1, Decimal("10"), "20240319", "webA"), (42, 1, Decimal("5"), "20240319", "webA"),
         (42, 2, Decimal("7"), "20240319", "webA"), (7, 3, Decimal("1"), "20240319", "webA")],
        "courseid bigint, orderid bigint, sellmoney decimal(10,4), dt string, dn string",
    )
    pay = spark.createDataFrame([(1, "20240319", "webA"), (1, "20240319", "webA"), (3, "20240320", "webA")], "orderid bigint, dt string, dn string")
    got = {r.courseid: (r.lines, r.paid_lines, r.sellmoney, r.paid_sellmoney) for r in sales.sales_summary(cart, pay).collect()}
    assert got == {42: (3, 2, Decimal("22"), Decimal("15")), 7: (1, 0, Decimal("1"), None)}
