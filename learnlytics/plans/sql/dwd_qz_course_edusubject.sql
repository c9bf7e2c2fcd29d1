-- Rows of QzCourseEduSubject.log that are one JSON object, typed column by column.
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
