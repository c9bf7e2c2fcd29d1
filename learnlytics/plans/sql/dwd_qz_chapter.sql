-- Rows of QzChapter.log that are one JSON object, typed column by column.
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
