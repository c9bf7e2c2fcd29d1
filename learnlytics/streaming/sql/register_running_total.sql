-- All-time registrations per platform.
SELECT platform, count(*) AS num FROM (SELECT p[1] AS uid, CASE p[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform,
    CASE WHEN regexp_matches(p[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END AS t
FROM (SELECT msg_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM register_feed) WHERE len(p) = 3) GROUP BY platform
