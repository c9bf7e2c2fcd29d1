-- Courses offered per site with course and subject rows.
WITH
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
)
SELECT sc.sitecourseid, sc.siteid, sc.courseid, sc.sitecoursename, sc.coursechapter, sc.sequence, sc.status,
    sc.creator AS sitecourse_creator, sc.createtime AS sitecourse_createtime, sc.helppaperstatus, sc.servertype, sc.boardid,
    sc.showstatus, co.majorid, co.coursename, co.isadvc, co.chapterlistid, co.pointlistid, ce.courseeduid, ce.edusubjectid,
    sc.dt, sc.dn
FROM dwd_qz_site_course sc
JOIN dwd_qz_course co ON sc.courseid = co.courseid AND sc.dn = co.dn AND sc.dt = co.dt
JOIN dwd_qz_course_edusubject ce ON sc.courseid = ce.courseid AND sc.dn = ce.dn AND sc.dt = ce.dt
