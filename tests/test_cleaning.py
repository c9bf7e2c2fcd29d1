"""Log validation and typed field rules on invented log lines."""

from decimal import Decimal

from learnlytics.operators.cleaning import clean_log
from learnlytics.plans import log_specs
from learnlytics.sources.json_logs import line_quality, quarantine

# made-up dimension log lines: valid, quoted numbers, missing keys, junk
LINES = [
    (1, "QzPointQuestion.log", '{"pointid":5,"questionid":"7","questype":2,"dt":"20240318","dn":"webA"}'),
    (2, "QzPointQuestion.log", '{"pointid":5,"questionid":8,"questtype":3,"dt":"20240318","dn":"webA"}'),
    (3, "QzPointQuestion.log", '{"questionid":9,"dt":"20240318","dn":"webA"}'),
    (4, "QzPointQuestion.log", '{"pointid":"x","questionid":null,"dt":"20240318","dn":"webA"}'),
    (5, "QzPointQuestion.log", '[{"pointid":1}]'),
    (6, "QzPointQuestion.log", "null"),
    (7, "QzPointQuestion.log", "7"),
    (8, "QzPointQuestion.log", ""),
    (9, "QzPointQuestion.log", '{"pointid":1,'),
    (10, "QzPointQuestion.log", '{"pointid":1} trailing'),
    (11, "QzPointQuestion.log", "{}"),
    (12, "QzQuestion.log", '{"questionid":1,"score":2.25,"splitscore":null,"dt":"20240318","dn":"webA"}'),
    (13, "QzQuestion.log", '{"questionid":2,"score":"n/a","dt":"20240318","dn":"webA"}'),
    (14, "QzPoint.log", '{"pointid":3,"score":4.75,"dt":"20240318","dn":"webA"}'),
    (15, "QzCourse.log", '{"courseid":1,"sequnece":"5","dt":"20240318","dn":"webA"}'),
]


def lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, logfile string, line string")


def test_integers_and_spare_keys(spark):
    rows = clean_log(lines(spark), log_specs.QZ_POINT_QUESTION).collect()
    got = [(r.pointid, r.questionid, r.questype) for r in rows]
    assert got == [(5, 7, 2), (5, 8, 3), (0, 9, 0), (None, None, 0), (0, 0, 0)]


def test_decimals_and_sequence_spare(spark):
    q = {r.questionid: r for r in clean_log(lines(spark), log_specs.QZ_QUESTION).collect()}
    assert q[1].score == Decimal("2.3") and q[1].splitscore == Decimal("0.0")
    assert q[2].score is None and q[2].splitscore == Decimal("0.0")
    p = clean_log(lines(spark), log_specs.QZ_POINT).first()
    assert p.score == Decimal("4.8")
    c = clean_log(lines(spark), log_specs.QZ_COURSE).first()
    assert c.sequence == "5"


def test_line_quality_and_quarantine(spark):
    q = {r.logfile: (r.total_lines, r.kept_lines, r.dropped_lines) for r in line_quality(lines(spark)).collect()}
    assert q["QzPointQuestion.log"] == (11, 5, 6)
    dropped = sorted(r.line_id for r in quarantine(lines(spark)).collect())
    assert dropped == [5, 6, 7, 8, 9, 10]
