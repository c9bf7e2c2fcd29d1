-- Rows of QzSiteCourse.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.sitecourseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.sitecourseid') THEN (line->>'$.sitecourseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.sitecourseid') THEN (line->>'$.sitecourseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS sitecourseid,
    CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
    CASE WHEN json_exists(line, '$.courseid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.courseid') THEN (line->>'$.courseid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS courseid,
    CASE WHEN json_exists(line, '$.sitecoursename') THEN (line->>'$.sitecoursename') ELSE NULL END AS sitecoursename,
    CASE WHEN json_exists(line, '$.coursechapter') THEN (line->>'$.coursechapter') ELSE NULL END AS coursechapter,
    CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
    CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
    CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
    CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
    CASE WHEN json_exists(line, '$.helppaperstatus') THEN (line->>'$.helppaperstatus') ELSE NULL END AS helppaperstatus,
    CASE WHEN json_exists(line, '$.servertype') THEN (line->>'$.servertype') ELSE NULL END AS servertype,
    CASE WHEN json_exists(line, '$.boardid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.boardid') THEN (line->>'$.boardid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.boardid') THEN (line->>'$.boardid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS boardid,
    CASE WHEN json_exists(line, '$.showstatus') THEN (line->>'$.showstatus') ELSE NULL END AS showstatus,
    CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'QzSiteCourse.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
