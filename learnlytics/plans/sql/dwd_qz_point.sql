-- Rows of QzPoint.log that are one JSON object, typed column by column.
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
