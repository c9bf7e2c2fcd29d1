-- Rows of QzPaper.log that are one JSON object, typed column by column.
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
