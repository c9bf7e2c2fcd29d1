-- Rows holding a paper view's three lowest distinct scores.
WITH
dwd_qz_chapter AS (
    SELECT
        CASE WHEN json_exists(line, '$.chapterid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterid,
        CASE WHEN json_exists(line, '$.chapterlistid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterlistid,
        CASE WHEN json_exists(line, '$.chaptername') THEN (line->>'$.chaptername') ELSE NULL END AS chaptername,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.showstatus') THEN (line->>'$.showstatus') ELSE NULL END AS showstatus,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.chapternum') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapternum') THEN (line->>'$.chapternum') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapternum') THEN (line->>'$.chapternum') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapternum,
        CASE WHEN json_exists(line, '$.outchapterid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.outchapterid') THEN (line->>'$.outchapterid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.outchapterid') THEN (line->>'$.outchapterid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS outchapterid,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzChapter.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_chapter_list AS (
    SELECT
        CASE WHEN json_exists(line, '$.chapterlistid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterlistid,
        CASE WHEN json_exists(line, '$.chapterlistname') THEN (line->>'$.chapterlistname') ELSE NULL END AS chapterlistname,
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.chapterallnum') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterallnum') THEN (line->>'$.chapterallnum') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterallnum') THEN (line->>'$.chapterallnum') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterallnum,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzChapterList.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_point AS (
    SELECT
        CASE WHEN json_exists(line, '$.pointid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.pointid') THEN (line->>'$.pointid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.pointid') THEN (line->>'$.pointid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS pointid,
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.pointname') THEN (line->>'$.pointname') ELSE NULL END AS pointname,
        CASE WHEN json_exists(line, '$.pointyear') THEN (line->>'$.pointyear') ELSE NULL END AS pointyear,
        CASE WHEN json_exists(line, '$.chapter') THEN (line->>'$.chapter') ELSE NULL END AS chapter,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.modifystatus') THEN (line->>'$.modifystatus') ELSE NULL END AS modifystatus,
        CASE WHEN json_exists(line, '$.excisenum') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.excisenum') THEN (line->>'$.excisenum') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.excisenum') THEN (line->>'$.excisenum') ELSE NULL END) AS BIGINT) END ELSE 0 END AS excisenum,
        CASE WHEN json_exists(line, '$.pointlistid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.pointlistid') THEN (line->>'$.pointlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.pointlistid') THEN (line->>'$.pointlistid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS pointlistid,
        CASE WHEN json_exists(line, '$.chapterid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterid,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.pointdescribe') THEN (line->>'$.pointdescribe') ELSE NULL END AS pointdescribe,
        CASE WHEN json_exists(line, '$.pointlevel') THEN (line->>'$.pointlevel') ELSE NULL END AS pointlevel,
        CASE WHEN json_exists(line, '$.typelist') THEN (line->>'$.typelist') ELSE NULL END AS typelist,
        TRY_CAST(CASE WHEN json_exists(line, '$.score') THEN (line->>'$.score') ELSE NULL END AS DECIMAL(4,1)) AS score,
        CASE WHEN json_exists(line, '$.thought') THEN (line->>'$.thought') ELSE NULL END AS thought,
        CASE WHEN json_exists(line, '$.remid') THEN (line->>'$.remid') ELSE NULL END AS remid,
        CASE WHEN json_exists(line, '$.pointnamelist') THEN (line->>'$.pointnamelist') ELSE NULL END AS pointnamelist,
        CASE WHEN json_exists(line, '$.typelistids') THEN (line->>'$.typelistids') ELSE NULL END AS typelistids,
        CASE WHEN json_exists(line, '$.pointlist') THEN (line->>'$.pointlist') ELSE NULL END AS pointlist,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzPoint.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_point_question AS (
    SELECT
        CASE WHEN json_exists(line, '$.pointid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.pointid') THEN (line->>'$.pointid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.pointid') THEN (line->>'$.pointid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS pointid,
        CASE WHEN json_exists(line, '$.questionid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questionid') THEN (line->>'$.questionid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questionid') THEN (line->>'$.questionid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS questionid,
        CASE WHEN json_exists(line, '$.questype') OR json_exists(line, '$.questtype') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questype') THEN (line->>'$.questype') ELSE CASE WHEN json_exists(line, '$.questtype') THEN (line->>'$.questtype') ELSE NULL END END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questype') THEN (line->>'$.questype') ELSE CASE WHEN json_exists(line, '$.questtype') THEN (line->>'$.questtype') ELSE NULL END END) AS BIGINT) END ELSE 0 END AS questype,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzPointQuestion.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_site_course AS (
    SELECT
        CASE WHEN json_exists(line, '$.sitecourseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.sitecourseid') THEN (line->>'$.sitecourseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.sitecourseid') THEN (line->>'$.sitecourseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS sitecourseid,
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.sitecoursename') THEN (line->>'$.sitecoursename') ELSE NULL END AS sitecoursename,
        CASE WHEN json_exists(line, '$.coursechapter') THEN (line->>'$.coursechapter') ELSE NULL END AS coursechapter,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.helppaperstatus') THEN (line->>'$.helppaperstatus') ELSE NULL END AS helppaperstatus,
        CASE WHEN json_exists(line, '$.servertype') THEN (line->>'$.servertype') ELSE NULL END AS servertype,
        CASE WHEN json_exists(line, '$.boardid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.boardid') THEN (line->>'$.boardid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.boardid') THEN (line->>'$.boardid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS boardid,
        CASE WHEN json_exists(line, '$.showstatus') THEN (line->>'$.showstatus') ELSE NULL END AS showstatus,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzSiteCourse.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_course AS (
    SELECT
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.majorid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS majorid,
        CASE WHEN json_exists(line, '$.coursename') THEN (line->>'$.coursename') ELSE NULL END AS coursename,
        CASE WHEN json_exists(line, '$.coursechapter') THEN (line->>'$.coursechapter') ELSE NULL END AS coursechapter,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE CASE WHEN json_exists(line, '$.sequnece') THEN (line->>'$.sequnece') ELSE NULL END END AS sequence,
        CASE WHEN json_exists(line, '$.isadvc') THEN (line->>'$.isadvc') ELSE NULL END AS isadvc,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.chapterlistid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterlistid,
        CASE WHEN json_exists(line, '$.pointlistid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.pointlistid') THEN (line->>'$.pointlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.pointlistid') THEN (line->>'$.pointlistid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS pointlistid,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzCourse.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_course_edusubject AS (
    SELECT
        CASE WHEN json_exists(line, '$.courseeduid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseeduid') THEN (line->>'$.courseeduid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseeduid') THEN (line->>'$.courseeduid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseeduid,
        CASE WHEN json_exists(line, '$.edusubjectid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.edusubjectid') THEN (line->>'$.edusubjectid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.edusubjectid') THEN (line->>'$.edusubjectid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS edusubjectid,
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.majorid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS majorid,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzCourseEduSubject.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_major AS (
    SELECT
        CASE WHEN json_exists(line, '$.majorid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS majorid,
        CASE WHEN json_exists(line, '$.businessid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS businessid,
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.majorname') THEN (line->>'$.majorname') ELSE NULL END AS majorname,
        CASE WHEN json_exists(line, '$.shortname') THEN (line->>'$.shortname') ELSE NULL END AS shortname,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.columm_sitetype') THEN (line->>'$.columm_sitetype') ELSE NULL END AS columm_sitetype,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzMajor.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_website AS (
    SELECT
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.sitename') THEN (line->>'$.sitename') ELSE NULL END AS sitename,
        CASE WHEN json_exists(line, '$.domain') THEN (line->>'$.domain') ELSE NULL END AS domain,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.multicastserver') THEN (line->>'$.multicastserver') ELSE NULL END AS multicastserver,
        CASE WHEN json_exists(line, '$.templateserver') THEN (line->>'$.templateserver') ELSE NULL END AS templateserver,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.multicastgateway') THEN (line->>'$.multicastgateway') ELSE NULL END AS multicastgateway,
        CASE WHEN json_exists(line, '$.multicastport') THEN (line->>'$.multicastport') ELSE NULL END AS multicastport,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzWebsite.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_business AS (
    SELECT
        CASE WHEN json_exists(line, '$.businessid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS businessid,
        CASE WHEN json_exists(line, '$.businessname') THEN (line->>'$.businessname') ELSE NULL END AS businessname,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzBusiness.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_paper_view AS (
    SELECT
        CASE WHEN json_exists(line, '$.paperviewid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.paperviewid') THEN (line->>'$.paperviewid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.paperviewid') THEN (line->>'$.paperviewid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS paperviewid,
        CASE WHEN json_exists(line, '$.paperid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.paperid') THEN (line->>'$.paperid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.paperid') THEN (line->>'$.paperid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS paperid,
        CASE WHEN json_exists(line, '$.paperviewname') THEN (line->>'$.paperviewname') ELSE NULL END AS paperviewname,
        CASE WHEN json_exists(line, '$.paperparam') THEN (line->>'$.paperparam') ELSE NULL END AS paperparam,
        CASE WHEN json_exists(line, '$.openstatus') THEN (line->>'$.openstatus') ELSE NULL END AS openstatus,
        CASE WHEN json_exists(line, '$.explainurl') THEN (line->>'$.explainurl') ELSE NULL END AS explainurl,
        CASE WHEN json_exists(line, '$.iscontest') THEN (line->>'$.iscontest') ELSE NULL END AS iscontest,
        CASE WHEN json_exists(line, '$.contesttime') THEN (line->>'$.contesttime') ELSE NULL END AS contesttime,
        CASE WHEN json_exists(line, '$.conteststarttime') THEN (line->>'$.conteststarttime') ELSE NULL END AS conteststarttime,
        CASE WHEN json_exists(line, '$.contestendtime') THEN (line->>'$.contestendtime') ELSE NULL END AS contestendtime,
        CASE WHEN json_exists(line, '$.contesttimelimit') THEN (line->>'$.contesttimelimit') ELSE NULL END AS contesttimelimit,
        CASE WHEN json_exists(line, '$.dayiid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.dayiid') THEN (line->>'$.dayiid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.dayiid') THEN (line->>'$.dayiid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS dayiid,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.paperviewcatid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.paperviewcatid') THEN (line->>'$.paperviewcatid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.paperviewcatid') THEN (line->>'$.paperviewcatid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS paperviewcatid,
        CASE WHEN json_exists(line, '$.modifystatus') THEN (line->>'$.modifystatus') ELSE NULL END AS modifystatus,
        CASE WHEN json_exists(line, '$.description') THEN (line->>'$.description') ELSE NULL END AS description,
        CASE WHEN json_exists(line, '$.papertype') THEN (line->>'$.papertype') ELSE NULL END AS papertype,
        CASE WHEN json_exists(line, '$.downurl') THEN (line->>'$.downurl') ELSE NULL END AS downurl,
        CASE WHEN json_exists(line, '$.paperuse') THEN (line->>'$.paperuse') ELSE NULL END AS paperuse,
        CASE WHEN json_exists(line, '$.paperdifficult') THEN (line->>'$.paperdifficult') ELSE NULL END AS paperdifficult,
        CASE WHEN json_exists(line, '$.testreport') THEN (line->>'$.testreport') ELSE NULL END AS testreport,
        CASE WHEN json_exists(line, '$.paperuseshow') THEN (line->>'$.paperuseshow') ELSE NULL END AS paperuseshow,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzPaperView.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_center_paper AS (
    SELECT
        CASE WHEN json_exists(line, '$.paperviewid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.paperviewid') THEN (line->>'$.paperviewid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.paperviewid') THEN (line->>'$.paperviewid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS paperviewid,
        CASE WHEN json_exists(line, '$.centerid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.centerid') THEN (line->>'$.centerid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.centerid') THEN (line->>'$.centerid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS centerid,
        CASE WHEN json_exists(line, '$.openstatus') THEN (line->>'$.openstatus') ELSE NULL END AS openstatus,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzCenterPaper.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_center AS (
    SELECT
        CASE WHEN json_exists(line, '$.centerid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.centerid') THEN (line->>'$.centerid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.centerid') THEN (line->>'$.centerid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS centerid,
        CASE WHEN json_exists(line, '$.centername') THEN (line->>'$.centername') ELSE NULL END AS centername,
        CASE WHEN json_exists(line, '$.centeryear') THEN (line->>'$.centeryear') ELSE NULL END AS centeryear,
        CASE WHEN json_exists(line, '$.centertype') THEN (line->>'$.centertype') ELSE NULL END AS centertype,
        CASE WHEN json_exists(line, '$.openstatus') THEN (line->>'$.openstatus') ELSE NULL END AS openstatus,
        CASE WHEN json_exists(line, '$.centerparam') THEN (line->>'$.centerparam') ELSE NULL END AS centerparam,
        CASE WHEN json_exists(line, '$.description') THEN (line->>'$.description') ELSE NULL END AS description,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.provideuser') THEN (line->>'$.provideuser') ELSE NULL END AS provideuser,
        CASE WHEN json_exists(line, '$.centerviewtype') THEN (line->>'$.centerviewtype') ELSE NULL END AS centerviewtype,
        CASE WHEN json_exists(line, '$.stage') THEN (line->>'$.stage') ELSE NULL END AS stage,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzCenter.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_paper AS (
    SELECT
        CASE WHEN json_exists(line, '$.paperid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.paperid') THEN (line->>'$.paperid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.paperid') THEN (line->>'$.paperid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS paperid,
        CASE WHEN json_exists(line, '$.papercatid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.papercatid') THEN (line->>'$.papercatid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.papercatid') THEN (line->>'$.papercatid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS papercatid,
        CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
        CASE WHEN json_exists(line, '$.paperyear') THEN (line->>'$.paperyear') ELSE NULL END AS paperyear,
        CASE WHEN json_exists(line, '$.chapter') THEN (line->>'$.chapter') ELSE NULL END AS chapter,
        CASE WHEN json_exists(line, '$.suitnum') THEN (line->>'$.suitnum') ELSE NULL END AS suitnum,
        CASE WHEN json_exists(line, '$.papername') THEN (line->>'$.papername') ELSE NULL END AS papername,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        TRY_CAST(CASE WHEN json_exists(line, '$.totalscore') THEN (line->>'$.totalscore') ELSE NULL END AS DECIMAL(4,1)) AS totalscore,
        CASE WHEN json_exists(line, '$.chapterid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterid,
        CASE WHEN json_exists(line, '$.chapterlistid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterlistid') THEN (line->>'$.chapterlistid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS chapterlistid,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzPaper.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_question AS (
    SELECT
        CASE WHEN json_exists(line, '$.questionid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questionid') THEN (line->>'$.questionid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questionid') THEN (line->>'$.questionid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS questionid,
        CASE WHEN json_exists(line, '$.parentid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.parentid') THEN (line->>'$.parentid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.parentid') THEN (line->>'$.parentid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS parentid,
        CASE WHEN json_exists(line, '$.questypeid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questypeid') THEN (line->>'$.questypeid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questypeid') THEN (line->>'$.questypeid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS questypeid,
        CASE WHEN json_exists(line, '$.quesviewtype') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.quesviewtype') THEN (line->>'$.quesviewtype') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.quesviewtype') THEN (line->>'$.quesviewtype') ELSE NULL END) AS BIGINT) END ELSE 0 END AS quesviewtype,
        CASE WHEN json_exists(line, '$.content') THEN (line->>'$.content') ELSE NULL END AS content,
        CASE WHEN json_exists(line, '$.answer') THEN (line->>'$.answer') ELSE NULL END AS answer,
        CASE WHEN json_exists(line, '$.analysis') THEN (line->>'$.analysis') ELSE NULL END AS analysis,
        CASE WHEN json_exists(line, '$.limitminute') THEN (line->>'$.limitminute') ELSE NULL END AS limitminute,
        CASE WHEN CASE WHEN json_exists(line, '$.score') THEN (line->>'$.score') ELSE NULL END IS NULL THEN CAST(0 AS DECIMAL(4,1)) ELSE TRY_CAST(CASE WHEN json_exists(line, '$.score') THEN (line->>'$.score') ELSE NULL END AS DECIMAL(4,1)) END AS score,
        CASE WHEN CASE WHEN json_exists(line, '$.splitscore') THEN (line->>'$.splitscore') ELSE NULL END IS NULL THEN CAST(0 AS DECIMAL(4,1)) ELSE TRY_CAST(CASE WHEN json_exists(line, '$.splitscore') THEN (line->>'$.splitscore') ELSE NULL END AS DECIMAL(4,1)) END AS splitscore,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.optnum') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.optnum') THEN (line->>'$.optnum') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.optnum') THEN (line->>'$.optnum') ELSE NULL END) AS BIGINT) END ELSE 0 END AS optnum,
        CASE WHEN json_exists(line, '$.lecture') THEN (line->>'$.lecture') ELSE NULL END AS lecture,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.modifystatus') THEN (line->>'$.modifystatus') ELSE NULL END AS modifystatus,
        CASE WHEN json_exists(line, '$.attanswer') THEN (line->>'$.attanswer') ELSE NULL END AS attanswer,
        CASE WHEN json_exists(line, '$.questag') THEN (line->>'$.questag') ELSE NULL END AS questag,
        CASE WHEN json_exists(line, '$.vanalysisaddr') THEN (line->>'$.vanalysisaddr') ELSE NULL END AS vanalysisaddr,
        CASE WHEN json_exists(line, '$.difficulty') THEN (line->>'$.difficulty') ELSE NULL END AS difficulty,
        CASE WHEN json_exists(line, '$.quesskill') THEN (line->>'$.quesskill') ELSE NULL END AS quesskill,
        CASE WHEN json_exists(line, '$.vdeoaddr') THEN (line->>'$.vdeoaddr') ELSE NULL END AS vdeoaddr,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzQuestion.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_question_type AS (
    SELECT
        CASE WHEN json_exists(line, '$.quesviewtype') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.quesviewtype') THEN (line->>'$.quesviewtype') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.quesviewtype') THEN (line->>'$.quesviewtype') ELSE NULL END) AS BIGINT) END ELSE 0 END AS quesviewtype,
        CASE WHEN json_exists(line, '$.viewtypename') THEN (line->>'$.viewtypename') ELSE NULL END AS viewtypename,
        CASE WHEN json_exists(line, '$.questypeid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questypeid') THEN (line->>'$.questypeid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questypeid') THEN (line->>'$.questypeid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS questypeid,
        CASE WHEN json_exists(line, '$.description') THEN (line->>'$.description') ELSE NULL END AS description,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.papertypename') THEN (line->>'$.papertypename') ELSE NULL END AS papertypename,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.remark') THEN (line->>'$.remark') ELSE NULL END AS remark,
        CASE WHEN json_exists(line, '$.splitscoretype') THEN (line->>'$.splitscoretype') ELSE NULL END AS splitscoretype,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzQuestionType.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
answers AS (
    SELECT
        coalesce(userid, 0) AS userid, coalesce(paperviewid, 0) AS paperviewid, coalesce(chapterid, 0) AS chapterid,
        coalesce(sitecourseid, 0) AS sitecourseid, coalesce(questionid, 0) AS questionid, coalesce(majorid, 0) AS majorid,
        useranswer, istrue, lasttime, opertype, coalesce(paperid, 0) AS paperid, coalesce(spendtime, 0) AS spendtime,
        TRY_CAST(score AS DECIMAL(4,1)) AS score, CAST(coalesce(question_answer, 0) AS INTEGER) AS question_answer, dt, dn
    FROM paper_answers
),
dws_qz_chapter AS (
    SELECT c.chapterid, c.chapterlistid, c.chaptername, c.sequence, c.showstatus, cl.status, c.creator AS chapter_creator,
        c.createtime AS chapter_createtime, c.courseid AS chapter_courseid, c.chapternum, cl.chapterallnum, c.outchapterid,
        cl.chapterlistname, p.pointid, pq.questionid, pq.questype, p.pointname, p.pointyear, p.chapter, p.excisenum, p.pointlistid,
        p.pointdescribe, p.pointlevel, p.typelist, p.score AS point_score, p.thought, p.remid, p.pointnamelist, p.typelistids,
        p.pointlist, c.dt, c.dn
    FROM dwd_qz_chapter c
    JOIN dwd_qz_chapter_list cl ON c.chapterlistid = cl.chapterlistid AND c.dn = cl.dn AND c.dt = cl.dt
    JOIN dwd_qz_point p ON c.chapterid = p.chapterid AND c.dn = p.dn AND c.dt = p.dt
    JOIN dwd_qz_point_question pq ON p.pointid = pq.pointid AND p.dn = pq.dn AND p.dt = pq.dt
),
dws_qz_course AS (
    SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence, sc.status,
        sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime, sc.helppaperstatus, sc.servertype, sc.boardid,
        sc.showstatus, co.majorid, co.coursename, co.isadvc, co.chapterlistid, co.pointlistid, ce.courseeduid, ce.edusubjectid,
        sc.dt, sc.dn
    FROM dwd_qz_site_course sc
    JOIN dwd_qz_course co ON sc.courseid = co.courseid AND sc.dn = co.dn AND sc.dt = co.dt
    JOIN dwd_qz_course_edusubject ce ON sc.courseid = ce.courseid AND sc.dn = ce.dn AND sc.dt = ce.dt
),
dws_qz_major AS (
    SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence, m.creator AS major_creator,
        m.createtime AS major_createtime, b.businessname, w.sitename, w.domain, w.multicastserver, w.templateserver,
        w.multicastgateway, w.multicastport, m.dt, m.dn
    FROM dwd_qz_major m
    JOIN dwd_qz_website w ON m.siteid = w.siteid AND m.dn = w.dn AND m.dt = w.dt
    JOIN dwd_qz_business b ON m.businessid = b.businessid AND m.dn = b.dn AND m.dt = b.dt
),
dws_qz_paper AS (
    SELECT v.paperviewid, v.paperid, v.paperviewname, v.paperparam, v.openstatus, v.explainurl, v.iscontest, v.contesttime,
        v.conteststarttime, v.contestendtime, v.contesttimelimit, v.dayiid, v.status, v.creator AS paper_view_creator,
        v.createtime AS paper_view_createtime, v.paperviewcatid, v.modifystatus, v.description, v.paperuse, v.paperdifficult,
        v.testreport, v.paperuseshow, cp.centerid, cp.sequence, ce.centername, ce.centeryear, ce.centertype, ce.provideuser,
        ce.centerviewtype, ce.stage, pa.papercatid, pa.courseid, pa.paperyear, pa.suitnum, pa.papername, pa.totalscore,
        pa.chapterid, pa.chapterlistid, v.dt, v.dn
    FROM dwd_qz_paper_view v
    LEFT JOIN dwd_qz_center_paper cp ON v.paperviewid = cp.paperviewid AND v.dn = cp.dn AND v.dt = cp.dt
    LEFT JOIN dwd_qz_center ce ON cp.centerid = ce.centerid AND cp.dn = ce.dn AND cp.dt = ce.dt
    JOIN dwd_qz_paper pa ON v.paperid = pa.paperid AND v.dn = pa.dn AND v.dt = pa.dt
),
dws_qz_question AS (
    SELECT q.questionid, q.parentid, q.questypeid, q.quesviewtype, q.content, q.answer, q.analysis, q.limitminute, q.score,
        q.splitscore, q.status, q.optnum, q.lecture, q.creator, q.createtime, q.modifystatus, q.attanswer, q.questag,
        q.vanalysisaddr, q.difficulty, q.quesskill, q.vdeoaddr, t.viewtypename, t.papertypename, t.remark, t.splitscoretype,
        t.description, q.dt, q.dn
    FROM dwd_qz_question q
    JOIN dwd_qz_question_type t ON q.questypeid = t.questypeid AND q.dn = t.dn AND q.dt = t.dt
),
d AS (
    SELECT a.userid, co.courseid, a.questionid, a.useranswer, a.istrue, a.lasttime, a.opertype, pa.paperid, a.spendtime,
        a.chapterid, ch.chaptername, ch.pointid, ch.pointname, a.sitecourseid, co.sitecoursename, co.coursename, co.edusubjectid,
        a.majorid, ma.majorname, ma.shortname, a.paperviewid, pa.paperviewname, pa.papername, pa.centerid, a.score,
        a.question_answer AS user_question_answer, a.dt, a.dn
    FROM answers a
    JOIN dws_qz_course co ON a.sitecourseid = co.sitecourseid AND a.dn = co.dn AND a.dt = co.dt
    JOIN dws_qz_chapter ch ON a.chapterid = ch.chapterid AND a.dn = ch.dn AND a.dt = ch.dt
    JOIN dws_qz_major ma ON a.majorid = ma.majorid AND a.dn = ma.dn AND a.dt = ma.dt
    JOIN dws_qz_paper pa ON a.paperviewid = pa.paperviewid AND a.dn = pa.dn AND a.dt = pa.dt
    JOIN dws_qz_question qu ON a.questionid = qu.questionid AND a.dn = qu.dn AND a.dt = qu.dt
)
SELECT * FROM (
    SELECT userid, paperviewid, paperviewname, chaptername, pointname, sitecoursename, coursename, majorname, shortname, papername, score, CAST(dense_rank() OVER (PARTITION BY dt, paperviewid ORDER BY score ASC NULLS FIRST) AS INTEGER) AS rk, dt, dn FROM d
) WHERE rk <= 3
