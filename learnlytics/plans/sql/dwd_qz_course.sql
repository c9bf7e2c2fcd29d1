-- Rows of QzCourse.log that are one JSON object, typed column by column.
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
