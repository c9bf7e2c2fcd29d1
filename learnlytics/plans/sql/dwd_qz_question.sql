-- Rows of QzQuestion.log that are one JSON object, typed column by column.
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
