-- Rows of salecourse.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END AS courseid,
    CASE WHEN json_exists(line, '$.coursename') THEN (line->>'$.coursename') ELSE NULL END AS coursename,
    CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.pointlistid') THEN (line->>'$.pointlistid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.pointlistid') THEN (line->>'$.pointlistid') ELSE NULL END) AS BIGINT) END AS pointlistid,
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END) AS BIGINT) END AS majorid,
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.chapterid') THEN (line->>'$.chapterid') ELSE NULL END) AS BIGINT) END AS chapterid,
    CASE WHEN json_exists(line, '$.chaptername') THEN (line->>'$.chaptername') ELSE NULL END AS chaptername,
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.edusubjectid') THEN (line->>'$.edusubjectid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.edusubjectid') THEN (line->>'$.edusubjectid') ELSE NULL END) AS BIGINT) END AS edusubjectid,
    CASE WHEN json_exists(line, '$.edusubjectname') THEN (line->>'$.edusubjectname') ELSE NULL END AS edusubjectname,
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.teacherid') THEN (line->>'$.teacherid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.teacherid') THEN (line->>'$.teacherid') ELSE NULL END) AS BIGINT) END AS teacherid,
    CASE WHEN json_exists(line, '$.teachername') THEN (line->>'$.teachername') ELSE NULL END AS teachername,
    CASE WHEN json_exists(line, '$.coursemanager') THEN (line->>'$.coursemanager') ELSE NULL END AS coursemanager,
    CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.money') THEN (line->>'$.money') ELSE NULL END, '^\s*-?[0-9]+(\.[0-9]+)?\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.money') THEN (line->>'$.money') ELSE NULL END) AS DECIMAL(10,4)) END AS money,
    CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'salecourse.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
