-- Rows of QzQuestionType.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.quesviewtype') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.quesviewtype') THEN (line->>'$.quesviewtype') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.quesviewtype') THEN (line->>'$.quesviewtype') ELSE NULL END) AS BIGINT) END ELSE 0 END AS quesviewtype,
    CASE WHEN json_exists(line, '$.viewtypename') THEN (line->>'$.viewtypename') ELSE NULL END AS viewtypename,
    CASE WHEN json_exists(line, '$.questypeid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questypeid') THEN (line->>'$.questypeid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questypeid') THEN (line->>'$.questypeid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS questypeid,
    CASE WHEN json_exists(line, '$.description') THEN (line->>'$.description') ELSE NULL END AS description,
    CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
    CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
    CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
    CASE WHEN json_exists(line, '$.papertypename') THEN (line->>'$.papertypename') ELSE NULL END AS papertypename,
    CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
    CASE WHEN json_exists(line, '$.remark') THEN (line->>'$.remark') ELSE NULL END AS remark,
    CASE WHEN json_exists(line, '$.splitscoretype') THEN (line->>'$.splitscoretype') ELSE NULL END AS splitscoretype,
    CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'QzQuestionType.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
