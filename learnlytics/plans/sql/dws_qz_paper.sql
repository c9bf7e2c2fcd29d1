-- Paper views with optional centres and their paper.
WITH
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
)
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
