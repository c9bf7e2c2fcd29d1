-- Rows of baswewebsite.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
    CASE WHEN json_exists(line, '$.sitename') THEN (line->>'$.sitename') ELSE NULL END AS sitename,
    CASE WHEN json_exists(line, '$.siteurl') THEN (line->>'$.siteurl') ELSE NULL END AS siteurl,
    CASE WHEN json_exists(line, '$.delete') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.delete') THEN (line->>'$.delete') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.delete') THEN (line->>'$.delete') ELSE NULL END) AS BIGINT) END ELSE 0 END AS delete,
    CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
    CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'baswewebsite.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
