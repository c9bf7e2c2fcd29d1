-- Rows of baseadlog.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.adid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.adid') THEN (line->>'$.adid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.adid') THEN (line->>'$.adid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS adid,
    CASE WHEN json_exists(line, '$.adname') THEN (line->>'$.adname') ELSE NULL END AS adname,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'baseadlog.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
