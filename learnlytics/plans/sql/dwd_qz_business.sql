-- Rows of QzBusiness.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.businessid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS businessid,
    CASE WHEN json_exists(line, '$.businessname') THEN (line->>'$.businessname') ELSE NULL END AS businessname,
    CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
    CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
    CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
    CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
    CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
    CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'QzBusiness.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
