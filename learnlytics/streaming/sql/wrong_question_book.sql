-- Practice questions whose latest answer was wrong; of answers at the same time, a wrong one counts.
WITH answers AS (
    SELECT *, max(createtime) OVER (PARTITION BY userid, courseid, pointid, questionid) AS last_time
    FROM (SELECT CAST(p[1] AS BIGINT) AS userid, CAST(p[2] AS BIGINT) AS courseid, CAST(p[3] AS BIGINT) AS pointid,
    CAST(p[4] AS BIGINT) AS questionid, p[5] AS istrue, p[6] AS createtime
FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM quiz_feed) WHERE len(p) = 6 AND regexp_matches(p[1], '^-?[0-9]+$') AND regexp_matches(p[2], '^-?[0-9]+$')
    AND regexp_matches(p[3], '^-?[0-9]+$') AND regexp_matches(p[4], '^-?[0-9]+$'))
)
SELECT userid, courseid, pointid, questionid, count(*) AS attempts, count(*) FILTER (WHERE istrue <> '1') AS wrong_attempts, any_value(last_time) AS last_time
FROM answers GROUP BY userid, courseid, pointid, questionid
HAVING bool_or(createtime = last_time AND istrue <> '1')
