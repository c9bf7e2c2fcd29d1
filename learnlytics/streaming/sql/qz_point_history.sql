-- Distinct questions answered per user, course and point.
SELECT userid, courseid, pointid,
    array_to_string(list_sort(list(DISTINCT questionid)), ',') AS questionids, min(createtime) AS createtime, max(createtime) AS updatetime
FROM (SELECT CAST(p[1] AS BIGINT) AS userid, CAST(p[2] AS BIGINT) AS courseid, CAST(p[3] AS BIGINT) AS pointid,
    CAST(p[4] AS BIGINT) AS questionid, p[5] AS istrue, p[6] AS createtime
FROM (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM quiz_feed) WHERE len(p) = 6 AND regexp_matches(p[1], '^-?[0-9]+$') AND regexp_matches(p[2], '^-?[0-9]+$')
    AND regexp_matches(p[3], '^-?[0-9]+$') AND regexp_matches(p[4], '^-?[0-9]+$')) GROUP BY userid, courseid, pointid
