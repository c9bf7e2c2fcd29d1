"""Quiz warehouse: cleaned dimension snapshots and answers, the chapter,
course, major, paper, question and answer wide tables, and paper reports.

Dimensions are full snapshots per load day and tenant, so every join
matches ``dt`` and ``dn`` as well as its id.  ``day=None`` builds all days
at once; a day's result is the rows with that ``dt``.  The dimension logs
are of fixed size, so the joins against the answer fact are broadcast by
Spark's size check and the fact is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from learnlytics.functions.codes import score_band
from learnlytics.functions.numbers import mean_half_up, ratio_half_up
from learnlytics.operators.cleaning import LogSpec, clean_log, parse_logs, typed_rows
from learnlytics.operators.lists import joined_sorted_values
from learnlytics.operators.topn import top_distinct_values
from learnlytics.plans import log_specs
from learnlytics.sinks.writers import stage, stage_many
from learnlytics.sources.tables import read_table

DAY_KEYS = ["dn", "dt"]


def _on_day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == day)


# ---------------------------------------------------------------- cleaning


def clean_answers(answers: DataFrame) -> DataFrame:
    """The answer fact: null integers are 0, score rounded half-up to 0.1."""
    zero = F.lit(0).cast("bigint")
    ids = ["userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid"]
    return answers.select(
        *[F.coalesce(c, zero).alias(c) for c in ids],
        "useranswer", "istrue", "lasttime", "opertype",
        F.coalesce("paperid", zero).alias("paperid"),
        F.coalesce("spendtime", zero).alias("spendtime"),
        F.col("score").try_cast("decimal(4,1)").alias("score"),
        F.coalesce("question_answer", F.lit(0)).cast("int").alias("question_answer"),
        "dt", "dn",
    )


def _dim(spark: SparkSession, base: str, spec, day: str | None = None) -> DataFrame:
    return _on_day(clean_log(read_table(spark, base, "dim_logs"), spec), day)


def _cleaner(spec):
    def clean(spark: SparkSession, base: str) -> DataFrame:
        return _dim(spark, base, spec)

    clean.__name__ = spec.table
    clean.__doc__ = f"Rows of {spec.logfile} cleaned into {spec.table}."
    return clean


dwd_qz_chapter = _cleaner(log_specs.QZ_CHAPTER)
dwd_qz_chapter_list = _cleaner(log_specs.QZ_CHAPTER_LIST)
dwd_qz_point = _cleaner(log_specs.QZ_POINT)
dwd_qz_point_question = _cleaner(log_specs.QZ_POINT_QUESTION)
dwd_qz_site_course = _cleaner(log_specs.QZ_SITE_COURSE)
dwd_qz_course = _cleaner(log_specs.QZ_COURSE)
dwd_qz_course_edusubject = _cleaner(log_specs.QZ_COURSE_EDUSUBJECT)
dwd_qz_website = _cleaner(log_specs.QZ_WEBSITE)
dwd_qz_major = _cleaner(log_specs.QZ_MAJOR)
dwd_qz_business = _cleaner(log_specs.QZ_BUSINESS)
dwd_qz_paper_view = _cleaner(log_specs.QZ_PAPER_VIEW)
dwd_qz_center_paper = _cleaner(log_specs.QZ_CENTER_PAPER)
dwd_qz_paper = _cleaner(log_specs.QZ_PAPER)
dwd_qz_center = _cleaner(log_specs.QZ_CENTER)
dwd_qz_question = _cleaner(log_specs.QZ_QUESTION)
dwd_qz_question_type = _cleaner(log_specs.QZ_QUESTION_TYPE)


def dwd_qz_member_paper_question(spark: SparkSession, base: str) -> DataFrame:
    return clean_answers(read_table(spark, base, "paper_answers"))


# ------------------------------------------------------------- wide tables


def build_chapter_wide(chapter: DataFrame, chapter_list: DataFrame, point: DataFrame, point_question: DataFrame) -> DataFrame:
    """Chapter x point x question, per load day and tenant."""
    c = chapter.select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus",
        F.col("creator").alias("chapter_creator"), F.col("createtime").alias("chapter_createtime"),
        F.col("courseid").alias("chapter_courseid"), "chapternum", "outchapterid", *DAY_KEYS,
    )
    cl = chapter_list.select("chapterlistid", "chapterlistname", "chapterallnum", "status", *DAY_KEYS)
    p = point.select(
        "pointid", "chapterid", "pointname", "pointyear", "chapter", "excisenum", "pointlistid",
        "pointdescribe", "pointlevel", "typelist", F.col("score").alias("point_score"), "thought", "remid",
        "pointnamelist", "typelistids", "pointlist", *DAY_KEYS,
    )
    pq = point_question.select("pointid", "questionid", "questype", *DAY_KEYS)
    wide = (
        c.join(cl, ["chapterlistid", *DAY_KEYS])
        .join(p, ["chapterid", *DAY_KEYS])
        .join(pq, ["pointid", *DAY_KEYS])
    )
    return wide.select(
        "chapterid", "chapterlistid", "chaptername", "sequence", "showstatus", "status", "chapter_creator",
        "chapter_createtime", "chapter_courseid", "chapternum", "chapterallnum", "outchapterid",
        "chapterlistname", "pointid", "questionid", "questype", "pointname", "pointyear", "chapter",
        "excisenum", "pointlistid", "pointdescribe", "pointlevel", "typelist", "point_score", "thought",
        "remid", "pointnamelist", "typelistids", "pointlist", "dt", "dn",
    )


def build_course_wide(site_course: DataFrame, course: DataFrame, edusubject: DataFrame) -> DataFrame:
    sc = site_course.select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        F.col("creator").alias("sitecourse_creator"), F.col("createtime").alias("sitecourse_createtime"),
        "helppaperstatus", "servertype", "boardid", "showstatus", *DAY_KEYS,
    )
    co = course.select("courseid", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", *DAY_KEYS)
    ce = edusubject.select("courseid", "courseeduid", "edusubjectid", *DAY_KEYS)
    wide = sc.join(co, ["courseid", *DAY_KEYS]).join(ce, ["courseid", *DAY_KEYS])
    return wide.select(
        "sitecourseid", "siteid", "courseid", "sitecoursename", "coursechapter", "sequence", "status",
        "sitecourse_creator", "sitecourse_createtime", "helppaperstatus", "servertype", "boardid",
        "showstatus", "majorid", "coursename", "isadvc", "chapterlistid", "pointlistid", "courseeduid",
        "edusubjectid", "dt", "dn",
    )


def build_major_wide(major: DataFrame, website: DataFrame, business: DataFrame) -> DataFrame:
    m = major.select(
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence",
        F.col("creator").alias("major_creator"), F.col("createtime").alias("major_createtime"), *DAY_KEYS,
    )
    w = website.select(
        "siteid", "sitename", "domain", "multicastserver", "templateserver", "multicastgateway",
        "multicastport", *DAY_KEYS,
    )
    b = business.select("businessid", "businessname", *DAY_KEYS)
    wide = m.join(w, ["siteid", *DAY_KEYS]).join(b, ["businessid", *DAY_KEYS])
    return wide.select(
        "majorid", "businessid", "siteid", "majorname", "shortname", "status", "sequence", "major_creator",
        "major_createtime", "businessname", "sitename", "domain", "multicastserver", "templateserver",
        "multicastgateway", "multicastport", "dt", "dn",
    )


def build_paper_wide(paper_view: DataFrame, center_paper: DataFrame, center: DataFrame, paper: DataFrame) -> DataFrame:
    """Paper views, optionally with centres, and their paper."""
    v = paper_view.select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        F.col("creator").alias("paper_view_creator"), F.col("createtime").alias("paper_view_createtime"),
        "paperviewcatid", "modifystatus", "description", "paperuse", "paperdifficult", "testreport",
        "paperuseshow", *DAY_KEYS,
    )
    cp = center_paper.select("paperviewid", "centerid", "sequence", *DAY_KEYS)
    ce = center.select(
        "centerid", "centername", "centeryear", "centertype", "provideuser", "centerviewtype", "stage", *DAY_KEYS
    )
    pa = paper.select(
        "paperid", "papercatid", "courseid", "paperyear", "suitnum", "papername", "totalscore", "chapterid",
        "chapterlistid", *DAY_KEYS,
    )
    wide = (
        v.join(cp, ["paperviewid", *DAY_KEYS], "left")
        .join(ce, ["centerid", *DAY_KEYS], "left")
        .join(pa, ["paperid", *DAY_KEYS], "inner")
    )
    return wide.select(
        "paperviewid", "paperid", "paperviewname", "paperparam", "openstatus", "explainurl", "iscontest",
        "contesttime", "conteststarttime", "contestendtime", "contesttimelimit", "dayiid", "status",
        "paper_view_creator", "paper_view_createtime", "paperviewcatid", "modifystatus", "description",
        "paperuse", "paperdifficult", "testreport", "paperuseshow", "centerid", "sequence", "centername",
        "centeryear", "centertype", "provideuser", "centerviewtype", "stage", "papercatid", "courseid",
        "paperyear", "suitnum", "papername", "totalscore", "chapterid", "chapterlistid", "dt", "dn",
    )


def build_question_wide(question: DataFrame, question_type: DataFrame) -> DataFrame:
    qt = question_type.select(
        "questypeid", "viewtypename", "papertypename", "remark", "splitscoretype", "description", *DAY_KEYS
    )
    wide = question.join(qt, ["questypeid", *DAY_KEYS])
    return wide.select(
        "questionid", "parentid", "questypeid", "quesviewtype", "content", "answer", "analysis", "limitminute",
        "score", "splitscore", "status", "optnum", "lecture", "creator", "createtime", "modifystatus",
        "attanswer", "questag", "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr", "viewtypename",
        "papertypename", "remark", "splitscoretype", "description", "dt", "dn",
    )


def stage_answer_dimensions(course: DataFrame, chapter: DataFrame, major: DataFrame, paper: DataFrame, question: DataFrame) -> dict[str, DataFrame]:
    """The wide dimensions as answers need them, by the answer's id.

    They are pruned to the columns kept and staged in the shared job folder (as
    concurrent jobs), so Spark knows their size and broadcasts them while they are
    small; the answers are then not shuffled for them.
    """
    return stage_many(
        {
            "sitecourseid": course.select("sitecourseid", "courseid", "sitecoursename", "coursename", "edusubjectid", *DAY_KEYS),
            "chapterid": chapter.select("chapterid", "chaptername", "pointid", "pointname", *DAY_KEYS),
            "majorid": major.select("majorid", "majorname", "shortname", *DAY_KEYS),
            "paperviewid": paper.select("paperviewid", "paperid", "paperviewname", "papername", "centerid", *DAY_KEYS),
            "questionid": question.select("questionid", *DAY_KEYS),
        }
    )


def join_answer_dimensions(answers: DataFrame, dims: dict[str, DataFrame], more: Sequence[str] = ()) -> DataFrame:
    """Each answer with its rows in every dimension, and ``more`` columns of the answers.

    Every match multiplies rows: an answer repeats per point and question of its
    chapter, per subject of its course and per centre of its view.
    """
    wide = answers.select(
        "userid", "paperviewid", "chapterid", "sitecourseid", "questionid", "majorid", "useranswer", "istrue",
        "lasttime", "opertype", "spendtime", "score", F.col("question_answer").alias("user_question_answer"),
        *DAY_KEYS, *more,
    )
    for key, dim in dims.items():
        wide = wide.join(dim, [key, *DAY_KEYS])
    return wide.select(
        "userid", "courseid", "questionid", "useranswer", "istrue", "lasttime", "opertype", "paperid",
        "spendtime", "chapterid", "chaptername", "pointid", "pointname", "sitecourseid", "sitecoursename",
        "coursename", "edusubjectid", "majorid", "majorname", "shortname", "paperviewid", "paperviewname",
        "papername", "centerid", "score", "user_question_answer", "dt", "dn", *more,
    )


def build_answer_wide(
    answers: DataFrame, course: DataFrame, chapter: DataFrame, major: DataFrame, paper: DataFrame, question: DataFrame
) -> DataFrame:
    """Each answer with its course, chapter, major, paper and question rows."""
    return join_answer_dimensions(answers, stage_answer_dimensions(course, chapter, major, paper, question))


def _per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of rows per key, named after the first key."""
    return rows.groupBy(*keys, *DAY_KEYS).agg(F.count(F.lit(1)).alias(f"{keys[0]}_rows"))


def count_matches(table: Callable[[LogSpec], DataFrame]) -> dict[str, DataFrame]:
    """How many rows each id has in the wide table of its dimension: id, dn, dt, copies.

    ``table`` gives the cleaned dimension logs. The numbers of matches are multiplied
    along the joins, so the wide tables themselves are not built. Paper views count
    per name, and keep it.
    """
    s, n = log_specs, lambda key: F.col(f"{key}_rows")
    joined = lambda rows, other, key, how="inner": rows.join(_per_key(table(other), key), [key, *DAY_KEYS], how)
    courses = joined(joined(table(s.QZ_SITE_COURSE), s.QZ_COURSE, "courseid").withColumnRenamed("courseid_rows", "course_rows"), s.QZ_COURSE_EDUSUBJECT, "courseid")
    points = joined(table(s.QZ_POINT), s.QZ_POINT_QUESTION, "pointid").groupBy("chapterid", *DAY_KEYS).agg(F.sum("pointid_rows").alias("points"))
    chapters = joined(table(s.QZ_CHAPTER), s.QZ_CHAPTER_LIST, "chapterlistid").join(points, ["chapterid", *DAY_KEYS])
    majors = joined(joined(table(s.QZ_MAJOR), s.QZ_WEBSITE, "siteid"), s.QZ_BUSINESS, "businessid")
    centres = joined(table(s.QZ_CENTER_PAPER), s.QZ_CENTER, "centerid", "left")
    centres = centres.groupBy("paperviewid", *DAY_KEYS).agg(F.sum(F.coalesce(n("centerid"), F.lit(1))).alias("centres"))
    papers = joined(table(s.QZ_PAPER_VIEW), s.QZ_PAPER, "paperid").join(centres, ["paperviewid", *DAY_KEYS], "left")
    questions = joined(table(s.QZ_QUESTION), s.QZ_QUESTION_TYPE, "questypeid")
    counted = {
        "sitecourseid": (courses, n("course") * n("courseid")),
        "chapterid": (chapters, n("chapterlistid") * F.col("points")),
        "majorid": (majors, n("siteid") * n("businessid")),
        "paperviewid": (papers, n("paperid") * F.coalesce("centres", F.lit(1))),
        "questionid": (questions, n("questypeid")),
    }
    name = lambda key: ["paperviewname"] if key == "paperviewid" else []
    return {key: rows.groupBy(key, *DAY_KEYS, *name(key)).agg(F.sum(copies).alias(f"{key}_copies")) for key, (rows, copies) in counted.items()}


def build_answer_copies(answers: DataFrame, matches: dict[str, DataFrame]) -> DataFrame:
    """The answer wide table for counts and sums: each answer once per paper view name.

    ``copies`` is the number of its rows in the wide table, the product of its
    ``matches`` in each dimension, so no answer is multiplied before it is summed.
    """
    rows = answers.select(*matches, "spendtime", "score", F.col("question_answer").alias("user_question_answer"), *DAY_KEYS)
    for key, dim in stage_many(matches).items():
        rows = rows.join(dim, [key, *DAY_KEYS])
    copies = reduce(mul, [F.col(f"{key}_copies") for key in matches])
    return rows.select("paperviewid", "paperviewname", "questionid", "spendtime", "score", "user_question_answer", copies.alias("copies"), *DAY_KEYS)


def dws_qz_chapter(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    s = log_specs
    return build_chapter_wide(
        _dim(spark, base, s.QZ_CHAPTER, day), _dim(spark, base, s.QZ_CHAPTER_LIST, day),
        _dim(spark, base, s.QZ_POINT, day), _dim(spark, base, s.QZ_POINT_QUESTION, day),
    )


def dws_qz_course(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    s = log_specs
    return build_course_wide(
        _dim(spark, base, s.QZ_SITE_COURSE, day), _dim(spark, base, s.QZ_COURSE, day),
        _dim(spark, base, s.QZ_COURSE_EDUSUBJECT, day),
    )


def dws_qz_major(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    s = log_specs
    return build_major_wide(
        _dim(spark, base, s.QZ_MAJOR, day), _dim(spark, base, s.QZ_WEBSITE, day),
        _dim(spark, base, s.QZ_BUSINESS, day),
    )


def dws_qz_paper(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    s = log_specs
    return build_paper_wide(
        _dim(spark, base, s.QZ_PAPER_VIEW, day), _dim(spark, base, s.QZ_CENTER_PAPER, day),
        _dim(spark, base, s.QZ_CENTER, day), _dim(spark, base, s.QZ_PAPER, day),
    )


def dws_qz_question(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    s = log_specs
    return build_question_wide(_dim(spark, base, s.QZ_QUESTION, day), _dim(spark, base, s.QZ_QUESTION_TYPE, day))


# What the answer wide table and its reports read of the dimension logs.
ANSWER_COLUMNS = {
    "sitecourseid", "courseid", "sitecoursename", "coursename", "edusubjectid", "chapterid", "chapterlistid", "chaptername",
    "pointid", "pointname", "questionid", "questypeid", "majorid", "majorname", "shortname", "siteid", "businessid",
    "paperviewid", "paperviewname", "paperid", "papername", "centerid", "dt", "dn",
}


def _dimensions(spark: SparkSession, base: str, day: str | None) -> Callable[[LogSpec], DataFrame]:
    """The cleaned dimension logs, read and parsed in one pass; only ANSWER_COLUMNS are filled."""
    parsed = stage(parse_logs(read_table(spark, base, "dim_logs"), log_specs.QUIZ_SPECS, ANSWER_COLUMNS), "quiz_logs")
    return lambda spec: _on_day(typed_rows(parsed, spec), day)


def _wide_dimensions(table: Callable[[LogSpec], DataFrame]) -> list[DataFrame]:
    s = log_specs
    return [
        build_course_wide(*map(table, (s.QZ_SITE_COURSE, s.QZ_COURSE, s.QZ_COURSE_EDUSUBJECT))),
        build_chapter_wide(*map(table, (s.QZ_CHAPTER, s.QZ_CHAPTER_LIST, s.QZ_POINT, s.QZ_POINT_QUESTION))),
        build_major_wide(*map(table, (s.QZ_MAJOR, s.QZ_WEBSITE, s.QZ_BUSINESS))),
        build_paper_wide(*map(table, (s.QZ_PAPER_VIEW, s.QZ_CENTER_PAPER, s.QZ_CENTER, s.QZ_PAPER))),
        build_question_wide(*map(table, (s.QZ_QUESTION, s.QZ_QUESTION_TYPE))),
    ]


def _answers(spark: SparkSession, base: str, day: str | None) -> DataFrame:
    return _on_day(dwd_qz_member_paper_question(spark, base), day)


def dws_user_paper_detail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return build_answer_wide(_answers(spark, base, day), *_wide_dimensions(_dimensions(spark, base, day)))


def _answer_copies(spark: SparkSession, base: str, day: str | None) -> DataFrame:
    return build_answer_copies(_answers(spark, base, day), count_matches(_dimensions(spark, base, day)))


# ------------------------------------------------------------------ reports

VIEW_KEYS = ["paperviewid", "paperviewname", "dn", "dt"]


def _copies_if(detail: DataFrame, condition: Column) -> Column:
    """Number of wide rows that meet a condition; a row stands for ``copies`` rows if it has that column."""
    return F.sum(F.when(condition, _copies(detail)).otherwise(F.lit(0).cast("bigint")))


def _copies(detail: DataFrame) -> Column:
    return F.col("copies") if "copies" in detail.columns else F.lit(1).cast("bigint")


def paper_avg_time_and_score(detail: DataFrame) -> DataFrame:
    """Exact means of score and time spent per paper view, half-up to 0.1."""
    agg = detail.groupBy(*VIEW_KEYS).agg(
        F.sum(F.col("score") * _copies(detail)).alias("s_score"), _copies_if(detail, F.col("score").isNotNull()).alias("n_score"),
        F.sum(F.col("spendtime") * _copies(detail)).alias("s_time"), _copies_if(detail, F.col("spendtime").isNotNull()).alias("n_time"),
    )
    return agg.select(
        "paperviewid", "paperviewname",
        mean_half_up(F.col("s_score"), F.col("n_score"), 1, "decimal(4,1)").alias("avgscore"),
        mean_half_up(F.col("s_time"), F.col("n_time"), 0, "decimal(10,1)").alias("avgspendtime"),
        "dt", "dn",
    )


def paper_max_min(detail: DataFrame) -> DataFrame:
    return detail.groupBy(*VIEW_KEYS).agg(
        F.max("score").alias("maxscore"), F.min("score").alias("minscore")
    ).select("paperviewid", "paperviewname", "maxscore", "minscore", "dt", "dn")


USER_DETAIL_COLUMNS = [
    "userid", "paperviewid", "paperviewname", "chaptername", "pointname", "sitecoursename", "coursename",
    "majorname", "shortname", "papername", "score", "rk", "dt", "dn",
]


def score_extremes(detail: DataFrame, highest: bool, partition: tuple[str, ...] = ("paperviewid",)) -> DataFrame:
    """Rows holding one of the three highest (or lowest) distinct scores."""
    rows = detail.select(*[c for c in USER_DETAIL_COLUMNS if c != "rk"])
    ranked = top_distinct_values(rows, ["dt", *partition], "score", 3, descending=highest, rank_col="rk")
    return ranked.select(*USER_DETAIL_COLUMNS)


def score_segment_users(detail: DataFrame) -> DataFrame:
    """Comma-joined user ids per paper view and score band, repeats kept."""
    banded = detail.select(*VIEW_KEYS, score_band(F.col("score")).alias("score_segment"), "userid")
    keys = [*VIEW_KEYS, "score_segment"]
    lists = joined_sorted_values(banded, keys, "userid", "userids")
    return lists.select("paperviewid", "paperviewname", "score_segment", "userids", "dt", "dn")


def paper_pass_detail(detail: DataFrame) -> DataFrame:
    """Fail (0..60) and pass (>60) counts per view; both must be positive."""
    fail = (F.col("score") >= 0) & (F.col("score") <= 60)
    per_name = detail.groupBy(*VIEW_KEYS).agg(
        _copies_if(detail, fail).alias("name_fail"), _copies_if(detail, F.col("score") > 60).alias("name_pass")
    )
    view = Window.partitionBy("paperviewid", "dn", "dt")
    counted = per_name.select(
        *VIEW_KEYS, "name_fail",
        F.sum("name_fail").over(view).alias("unpasscount"),
        F.sum("name_pass").over(view).alias("passcount"),
    )
    kept = counted.where((F.col("name_fail") > 0) & (F.col("unpasscount") > 0) & (F.col("passcount") > 0))
    return kept.select(
        "paperviewid", "paperviewname",
        F.col("unpasscount").cast("bigint").alias("unpasscount"),
        F.col("passcount").cast("bigint").alias("passcount"),
        ratio_half_up(F.col("passcount"), F.col("passcount") + F.col("unpasscount")).alias("rate"),
        "dt", "dn",
    )


def question_error_detail(detail: DataFrame) -> DataFrame:
    agg = detail.groupBy("questionid", "dn", "dt").agg(
        _copies_if(detail, F.col("user_question_answer") == 0).alias("errcount"),
        _copies_if(detail, F.col("user_question_answer") == 1).alias("rightcount"),
    )
    kept = agg.where((F.col("errcount") > 0) & (F.col("rightcount") > 0))
    return kept.select(
        "questionid", "errcount", "rightcount",
        ratio_half_up(F.col("errcount"), F.col("errcount") + F.col("rightcount")).alias("rate"),
        "dt", "dn",
    )


def ads_paper_avgtimeandscore(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return paper_avg_time_and_score(_answer_copies(spark, base, day))


def ads_paper_maxdetail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return paper_max_min(_answer_copies(spark, base, day))


def _extreme_answers(spark: SparkSession, base: str, day: str | None, highest: bool) -> DataFrame:
    """``score_extremes`` of the answer wide table, with only the answers it keeps joined to their dimensions.

    Scores are ranked among the answers that match every dimension.
    """
    answers = _answers(spark, base, day)
    dims = stage_answer_dimensions(*_wide_dimensions(_dimensions(spark, base, day)))
    matching = answers
    for key, dim in dims.items():
        matching = matching.join(dim, [key, *DAY_KEYS], "left_semi")
    kept = top_distinct_values(answers, ["dt", "paperviewid"], "score", 3, descending=highest, among=matching)
    return join_answer_dimensions(kept, dims, ["rk"]).select(*USER_DETAIL_COLUMNS)


def ads_top3_userdetail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return _extreme_answers(spark, base, day, highest=True)


def ads_low3_userdetail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return _extreme_answers(spark, base, day, highest=False)


def ads_paper_scoresegment_user(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """User lists, listed by day, paper view and score band."""
    return score_segment_users(dws_user_paper_detail(spark, base, day)).orderBy(
        "dt", "paperviewid", F.col("score_segment").asc_nulls_first()
    )


def ads_user_paper_detail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    return paper_pass_detail(_answer_copies(spark, base, day))


def ads_user_question_detail(spark: SparkSession, base: str, day: str | None = None) -> DataFrame:
    """Question error rates, most errors first."""
    return question_error_detail(_answer_copies(spark, base, day)).orderBy(
        "dt", F.col("errcount").desc(), "questionid", "dn"
    )
