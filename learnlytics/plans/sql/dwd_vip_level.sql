-- Rows of pcenterMemViplevel.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.vip_id') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.vip_id') THEN (line->>'$.vip_id') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.vip_id') THEN (line->>'$.vip_id') ELSE NULL END) AS BIGINT) END ELSE 0 END AS vip_id,
    CASE WHEN json_exists(line, '$.vip_level') THEN (line->>'$.vip_level') ELSE NULL END AS vip_level,
    CASE WHEN json_exists(line, '$.start_time') THEN (line->>'$.start_time') ELSE NULL END AS start_time,
    CASE WHEN json_exists(line, '$.end_time') THEN (line->>'$.end_time') ELSE NULL END AS end_time,
    CASE WHEN json_exists(line, '$.last_modify_time') THEN (line->>'$.last_modify_time') ELSE NULL END AS last_modify_time,
    CASE WHEN json_exists(line, '$.max_free') THEN (line->>'$.max_free') ELSE NULL END AS max_free,
    CASE WHEN json_exists(line, '$.min_free') THEN (line->>'$.min_free') ELSE NULL END AS min_free,
    CASE WHEN json_exists(line, '$.next_level') THEN (line->>'$.next_level') ELSE NULL END AS next_level,
    CASE WHEN json_exists(line, '$.operator') THEN (line->>'$.operator') ELSE NULL END AS operator,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'pcenterMemViplevel.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
