-- Rows of QzCenterPaper.log that are one JSON object, typed column by column.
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
