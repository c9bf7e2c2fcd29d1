-- Coursewares that users with shared history have watched, scored over pairs of users.
WITH objects AS MATERIALIZED (SELECT arrival, value FROM video_feed WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
plays AS (
    SELECT * FROM (
        SELECT arrival,
            CASE WHEN json_exists(value, '$.uid') THEN CASE WHEN regexp_full_match(value->>'$.uid', '-?[0-9]+') THEN TRY_CAST(value->>'$.uid' AS BIGINT) END ELSE 0 END AS uid,
            CASE WHEN json_exists(value, '$.cwareid') THEN CASE WHEN regexp_full_match(value->>'$.cwareid', '-?[0-9]+') THEN TRY_CAST(value->>'$.cwareid' AS BIGINT) END ELSE 0 END AS cwareid,
            CASE WHEN json_exists(value, '$.videoid') THEN CASE WHEN regexp_full_match(value->>'$.videoid', '-?[0-9]+') THEN TRY_CAST(value->>'$.videoid' AS BIGINT) END ELSE 0 END AS videoid,
            CASE WHEN json_exists(value, '$.ts') THEN CASE WHEN regexp_full_match(value->>'$.ts', '-?[0-9]+') THEN TRY_CAST(value->>'$.ts' AS BIGINT) END ELSE 0 END AS ts,
            CASE WHEN json_exists(value, '$.te') THEN CASE WHEN regexp_full_match(value->>'$.te', '-?[0-9]+') THEN TRY_CAST(value->>'$.te' AS BIGINT) END ELSE 0 END AS te,
            CASE WHEN json_exists(value, '$.ps') THEN CASE WHEN regexp_full_match(value->>'$.ps', '-?[0-9]+') THEN TRY_CAST(value->>'$.ps' AS BIGINT) END ELSE 0 END AS ps,
            CASE WHEN json_exists(value, '$.pe') THEN CASE WHEN regexp_full_match(value->>'$.pe', '-?[0-9]+') THEN TRY_CAST(value->>'$.pe' AS BIGINT) END ELSE 0 END AS pe
        FROM objects)
    WHERE uid IS NOT NULL AND cwareid IS NOT NULL AND videoid IS NOT NULL AND ts IS NOT NULL AND te IS NOT NULL AND ps IS NOT NULL AND pe IS NOT NULL),
w AS (SELECT DISTINCT uid, cwareid FROM plays WHERE pe > ps),
shared AS (SELECT a.uid AS uid, b.uid AS other, count(*) AS n FROM w a JOIN w b ON a.cwareid = b.cwareid AND a.uid <> b.uid GROUP BY ALL),
scores AS (SELECT s.uid, w.cwareid, sum(s.n) AS score FROM shared s JOIN w ON w.uid = s.other
    WHERE NOT EXISTS (SELECT 1 FROM w own WHERE own.uid = s.uid AND own.cwareid = w.cwareid) GROUP BY ALL)
SELECT uid, cwareid, CAST(score AS BIGINT) AS score, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, cwareid) AS position FROM scores) WHERE position <= 5
