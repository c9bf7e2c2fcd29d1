-- Total, effective and newly covered watch time per user video.
WITH pl AS (SELECT *, CAST(trunc((te - ts) / 1000) AS BIGINT) AS wall FROM (SELECT msg_id, CASE WHEN json_exists(value, '$.uid') THEN CASE WHEN regexp_matches(value->>'$.uid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.uid') AS BIGINT) END ELSE 0 END AS uid, CASE WHEN json_exists(value, '$.cwareid') THEN CASE WHEN regexp_matches(value->>'$.cwareid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.cwareid') AS BIGINT) END ELSE 0 END AS cwareid, CASE WHEN json_exists(value, '$.videoid') THEN CASE WHEN regexp_matches(value->>'$.videoid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.videoid') AS BIGINT) END ELSE 0 END AS videoid, CASE WHEN json_exists(value, '$.chapterid') THEN CASE WHEN regexp_matches(value->>'$.chapterid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.chapterid') AS BIGINT) END ELSE 0 END AS chapterid, CASE WHEN json_exists(value, '$.edutypeid') THEN CASE WHEN regexp_matches(value->>'$.edutypeid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.edutypeid') AS BIGINT) END ELSE 0 END AS edutypeid, CASE WHEN json_exists(value, '$.subjectid') THEN CASE WHEN regexp_matches(value->>'$.subjectid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.subjectid') AS BIGINT) END ELSE 0 END AS subjectid, CASE WHEN json_exists(value, '$.ts') THEN CASE WHEN regexp_matches(value->>'$.ts', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.ts') AS BIGINT) END ELSE 0 END AS ts, CASE WHEN json_exists(value, '$.te') THEN CASE WHEN regexp_matches(value->>'$.te', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.te') AS BIGINT) END ELSE 0 END AS te, CASE WHEN json_exists(value, '$.ps') THEN CASE WHEN regexp_matches(value->>'$.ps', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.ps') AS BIGINT) END ELSE 0 END AS ps, CASE WHEN json_exists(value, '$.pe') THEN CASE WHEN regexp_matches(value->>'$.pe', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.pe') AS BIGINT) END ELSE 0 END AS pe,
    value->>'$.sourceType' AS sourcetype
FROM video_feed WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)),
v AS (SELECT * FROM pl WHERE pe > ps),
o AS (SELECT *, max(pe) OVER (PARTITION BY uid, cwareid, videoid ORDER BY ps, pe, ts, te, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
i AS (SELECT *, sum(CASE WHEN reach IS NULL OR ps > reach THEN 1 ELSE 0 END) OVER (PARTITION BY uid, cwareid, videoid ORDER BY ps, pe, ts, te, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM o),
m AS (SELECT uid, cwareid, videoid, island, min(ps) AS s, max(pe) AS e FROM i GROUP BY ALL),
keys AS (SELECT DISTINCT uid, cwareid, videoid FROM pl),
t AS (SELECT uid, cwareid, videoid, sum(wall) AS totaltime FROM pl GROUP BY ALL),
f AS (SELECT uid, cwareid, videoid, sum(CAST(trunc(wall * greatest(0, pe - greatest(ps, coalesce(reach, ps))) / (pe - ps)) AS BIGINT)) AS effecttime FROM o GROUP BY ALL),
c AS (SELECT uid, cwareid, videoid, sum(e - s) AS completetime FROM m GROUP BY ALL)
SELECT t.uid, t.cwareid, t.videoid, CAST(t.totaltime AS BIGINT) AS totaltime, CAST(coalesce(f.effecttime, 0) AS BIGINT) AS effecttime,
    CAST(coalesce(c.completetime, 0) AS BIGINT) AS completetime
FROM t
LEFT JOIN f ON t.uid = f.uid AND t.cwareid = f.cwareid AND t.videoid = f.videoid
LEFT JOIN c ON t.uid = c.uid AND t.cwareid = c.cwareid AND t.videoid = c.videoid
