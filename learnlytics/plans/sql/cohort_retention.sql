-- Members of each registration week who answer, practise or watch in it or in a later week, each counted once.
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
q AS (SELECT CAST(p[1] AS BIGINT) AS uid, p[6] AS createtime
    FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM quiz_feed)
    WHERE len(p) = 6 AND regexp_matches(p[1], '^-?[0-9]+$') AND regexp_matches(p[2], '^-?[0-9]+$') AND regexp_matches(p[3], '^-?[0-9]+$') AND regexp_matches(p[4], '^-?[0-9]+$')),
m AS (SELECT uid, date_trunc('week', min(CASE WHEN regexp_full_match(register, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(register, '%Y-%m-%d %H:%M:%S') END)) AS cohort FROM members GROUP BY uid HAVING cohort IS NOT NULL),
times AS (
    SELECT userid AS uid, CASE WHEN regexp_full_match(lasttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(lasttime, '%Y-%m-%d %H:%M:%S') END AS t FROM paper_answers
    UNION ALL SELECT uid, CASE WHEN regexp_full_match(createtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(createtime, '%Y-%m-%d %H:%M:%S') END FROM q
    UNION ALL SELECT uid, CAST(make_timestamp(ts * 1000) AS TIMESTAMP) FROM plays),
sizes AS (SELECT cohort, count(*) AS members FROM m GROUP BY cohort),
active AS (SELECT cohort, date_diff('day', cohort, date_trunc('week', t)) // 7 AS week_no, count(DISTINCT uid) AS active
    FROM m JOIN times USING (uid) WHERE t >= cohort GROUP BY ALL),
every AS (SELECT cohort, week_no, active FROM active UNION ALL SELECT cohort, 0, 0 FROM sizes)
SELECT CAST(cohort AS DATE) AS cohort_week, CAST(week_no AS BIGINT) AS week_no, any_value(members) AS members,
    CAST(sum(active) AS BIGINT) AS active, sum(active) / any_value(members) AS retention
FROM every JOIN sizes USING (cohort) GROUP BY cohort, week_no
