-- Rows of QzPaperView.log that are one JSON object, typed column by column.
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
