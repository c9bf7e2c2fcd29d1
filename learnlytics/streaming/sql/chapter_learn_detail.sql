-- Total watch time per chapterid.
SELECT chapterid AS chapterid, CAST(sum(wall) AS BIGINT) AS totaltime FROM (SELECT *, CAST(trunc((te - ts) / 1000) AS BIGINT) AS wall FROM (SELECT msg_id, CASE WHEN json_exists(value, '$.uid') THEN CASE WHEN regexp_matches(value->>'$.uid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.uid') AS BIGINT) END ELSE 0 END AS uid, CASE WHEN json_exists(value, '$.cwareid') THEN CASE WHEN regexp_matches(value->>'$.cwareid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.cwareid') AS BIGINT) END ELSE 0 END AS cwareid, CASE WHEN json_exists(value, '$.videoid') THEN CASE WHEN regexp_matches(value->>'$.videoid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.videoid') AS BIGINT) END ELSE 0 END AS videoid, CASE WHEN json_exists(value, '$.chapterid') THEN CASE WHEN regexp_matches(value->>'$.chapterid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.chapterid') AS BIGINT) END ELSE 0 END AS chapterid, CASE WHEN json_exists(value, '$.edutypeid') THEN CASE WHEN regexp_matches(value->>'$.edutypeid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.edutypeid') AS BIGINT) END ELSE 0 END AS edutypeid, CASE WHEN json_exists(value, '$.subjectid') THEN CASE WHEN regexp_matches(value->>'$.subjectid', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.subjectid') AS BIGINT) END ELSE 0 END AS subjectid, CASE WHEN json_exists(value, '$.ts') THEN CASE WHEN regexp_matches(value->>'$.ts', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.ts') AS BIGINT) END ELSE 0 END AS ts, CASE WHEN json_exists(value, '$.te') THEN CASE WHEN regexp_matches(value->>'$.te', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.te') AS BIGINT) END ELSE 0 END AS te, CASE WHEN json_exists(value, '$.ps') THEN CASE WHEN regexp_matches(value->>'$.ps', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.ps') AS BIGINT) END ELSE 0 END AS ps, CASE WHEN json_exists(value, '$.pe') THEN CASE WHEN regexp_matches(value->>'$.pe', '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(value->>'$.pe') AS BIGINT) END ELSE 0 END AS pe,
    value->>'$.sourceType' AS sourcetype
FROM video_feed WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)) GROUP BY chapterid
