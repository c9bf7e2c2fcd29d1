-- Rows of QzPointQuestion.log that are one JSON object, typed column by column.
SELECT
    CASE WHEN json_exists(line, '$.pointid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.pointid') THEN (line->>'$.pointid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.pointid') THEN (line->>'$.pointid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS pointid,
    CASE WHEN json_exists(line, '$.questionid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questionid') THEN (line->>'$.questionid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questionid') THEN (line->>'$.questionid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS questionid,
    CASE WHEN json_exists(line, '$.questype') OR json_exists(line, '$.questtype') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.questype') THEN (line->>'$.questype') ELSE CASE WHEN json_exists(line, '$.questtype') THEN (line->>'$.questtype') ELSE NULL END END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.questype') THEN (line->>'$.questype') ELSE CASE WHEN json_exists(line, '$.questtype') THEN (line->>'$.questtype') ELSE NULL END END) AS BIGINT) END ELSE 0 END AS questype,
    CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
    CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
    CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
    CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
FROM dim_logs
WHERE logfile = 'QzPointQuestion.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
