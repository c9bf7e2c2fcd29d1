-- Rows of QzCenter.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.centerid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.centerid') THEN (line->>'$.centerid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.centerid') THEN (line->>'$.centerid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS centerid,
    CASE WHEN json_exists(line, '$.centername') THEN (line->>'$.centername') ELSE NULL END AS centername,
    CASE WHEN json_exists(line, '$.centeryear') THEN (line->>'$.centeryear') ELSE NULL END AS centeryear,
    CASE WHEN json_exists(line, '$.centertype') THEN (line->>'$.centertype') ELSE NULL END AS centertype,
    CASE WHEN json_exists(line, '$.openstatus') THEN (line->>'$.openstatus') ELSE NULL END AS openstatus,
    CASE WHEN json_exists(line, '$.centerparam') THEN (line->>'$.centerparam') ELSE NULL END AS centerparam,
    CASE WHEN json_exists(line, '$.description') THEN (line->>'$.description') ELSE NULL END AS description,
    CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
    CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
    CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
    CASE WHEN json_exists(line, '$.provideuser') THEN (line->>'$.provideuser') ELSE NULL END AS provideuser,
    CASE WHEN json_exists(line, '$.centerviewtype') THEN (line->>'$.centerviewtype') ELSE NULL END AS centerviewtype,
    CASE WHEN json_exists(line, '$.stage') THEN (line->>'$.stage') ELSE NULL END AS stage,
    CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'QzCenter.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
