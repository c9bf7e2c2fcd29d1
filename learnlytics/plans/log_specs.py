"""Column specs of the dimension logs, in output column order.

Notation: ``name`` is a text column, ``name:kind`` a typed one (kinds in
``operators.cleaning``), and ``name:kind=key1|key2`` reads the first present
of several keys, for logs that carry a misspelt spare key.
"""

from __future__ import annotations

from learnlytics.operators.cleaning import Col, LogSpec


def spec(table: str, logfile: str, layout: str) -> LogSpec:
    cols = []
    for item in layout.split():
        name, _, rest = item.partition(":")
        kind, _, keys = rest.partition("=")
        cols.append(Col(name, kind or "str", tuple(keys.split("|")) if keys else ()))
    return LogSpec(table, logfile, tuple(cols))


# Member dimensions (tenant only, no load day).
BASE_AD = spec("dwd_base_ad", "baseadlog.log", "adid:int adname dn")
BASE_WEBSITE = spec(
    "dwd_base_website", "baswewebsite.log",
    "siteid:int sitename siteurl delete:int createtime creator dn",
)
VIP_LEVEL = spec(
    "dwd_vip_level", "pcenterMemViplevel.log",
    "vip_id:int vip_level start_time end_time last_modify_time max_free min_free next_level operator dn",
)

# Quiz dimensions, one full snapshot per load day and tenant.
QZ_CHAPTER = spec(
    "dwd_qz_chapter", "QzChapter.log",
    "chapterid:int chapterlistid:int chaptername sequence showstatus creator createtime "
    "courseid:int chapternum:int outchapterid:int dt dn",
)
QZ_CHAPTER_LIST = spec(
    "dwd_qz_chapter_list", "QzChapterList.log",
    "chapterlistid:int chapterlistname courseid:int chapterallnum:int sequence status creator createtime dt dn",
)
QZ_POINT = spec(
    "dwd_qz_point", "QzPoint.log",
    "pointid:int courseid:int pointname pointyear chapter creator createtime status modifystatus "
    "excisenum:int pointlistid:int chapterid:int sequence pointdescribe pointlevel typelist score:dec1 "
    "thought remid pointnamelist typelistids pointlist dt dn",
)
QZ_POINT_QUESTION = spec(
    "dwd_qz_point_question", "QzPointQuestion.log",
    "pointid:int questionid:int questype:int=questype|questtype creator createtime dt dn",
)
QZ_SITE_COURSE = spec(
    "dwd_qz_site_course", "QzSiteCourse.log",
    "sitecourseid:int siteid:int courseid:int sitecoursename coursechapter sequence status creator "
    "createtime helppaperstatus servertype boardid:int showstatus dt dn",
)
QZ_COURSE = spec(
    "dwd_qz_course", "QzCourse.log",
    "courseid:int majorid:int coursename coursechapter sequence:str=sequence|sequnece isadvc creator "
    "createtime status chapterlistid:int pointlistid:int dt dn",
)
QZ_COURSE_EDUSUBJECT = spec(
    "dwd_qz_course_edusubject", "QzCourseEduSubject.log",
    "courseeduid:int edusubjectid:int courseid:int creator createtime majorid:int dt dn",
)
QZ_WEBSITE = spec(
    "dwd_qz_website", "QzWebsite.log",
    "siteid:int sitename domain sequence multicastserver templateserver status creator createtime "
    "multicastgateway multicastport dt dn",
)
QZ_MAJOR = spec(
    "dwd_qz_major", "QzMajor.log",
    "majorid:int businessid:int siteid:int majorname shortname status sequence creator createtime "
    "columm_sitetype dt dn",
)
QZ_BUSINESS = spec(
    "dwd_qz_business", "QzBusiness.log",
    "businessid:int businessname sequence status creator createtime siteid:int dt dn",
)
QZ_PAPER_VIEW = spec(
    "dwd_qz_paper_view", "QzPaperView.log",
    "paperviewid:int paperid:int paperviewname paperparam openstatus explainurl iscontest contesttime "
    "conteststarttime contestendtime contesttimelimit dayiid:int status creator createtime "
    "paperviewcatid:int modifystatus description papertype downurl paperuse paperdifficult testreport "
    "paperuseshow dt dn",
)
QZ_CENTER_PAPER = spec(
    "dwd_qz_center_paper", "QzCenterPaper.log",
    "paperviewid:int centerid:int openstatus sequence creator createtime dt dn",
)
QZ_PAPER = spec(
    "dwd_qz_paper", "QzPaper.log",
    "paperid:int papercatid:int courseid:int paperyear chapter suitnum papername status creator "
    "createtime totalscore:dec1 chapterid:int chapterlistid:int dt dn",
)
QZ_CENTER = spec(
    "dwd_qz_center", "QzCenter.log",
    "centerid:int centername centeryear centertype openstatus centerparam description creator "
    "createtime sequence provideuser centerviewtype stage dt dn",
)
QZ_QUESTION = spec(
    "dwd_qz_question", "QzQuestion.log",
    "questionid:int parentid:int questypeid:int quesviewtype:int content answer analysis limitminute "
    "score:dec1z splitscore:dec1z status optnum:int lecture creator createtime modifystatus attanswer "
    "questag vanalysisaddr difficulty quesskill vdeoaddr dt dn",
)
QZ_QUESTION_TYPE = spec(
    "dwd_qz_question_type", "QzQuestionType.log",
    "quesviewtype:int viewtypename questypeid:int description status creator createtime papertypename "
    "sequence remark splitscoretype dt dn",
)

# Priced course catalogue: every value is text in the log, typed here.
SALE_COURSE = spec(
    "dwd_sale_course", "salecourse.log",
    "courseid:tint coursename status pointlistid:tint majorid:tint chapterid:tint chaptername "
    "edusubjectid:tint edusubjectname teacherid:tint teachername coursemanager money:tdec4 dt dn",
)

MEMBER_SPECS = (BASE_AD, BASE_WEBSITE, VIP_LEVEL)
QUIZ_SPECS = (
    QZ_CHAPTER, QZ_CHAPTER_LIST, QZ_POINT, QZ_POINT_QUESTION, QZ_SITE_COURSE, QZ_COURSE,
    QZ_COURSE_EDUSUBJECT, QZ_WEBSITE, QZ_MAJOR, QZ_BUSINESS, QZ_PAPER_VIEW, QZ_CENTER_PAPER,
    QZ_PAPER, QZ_CENTER, QZ_QUESTION, QZ_QUESTION_TYPE,
)
ALL_SPECS = {s.table: s for s in (*MEMBER_SPECS, *QUIZ_SPECS, SALE_COURSE)}
