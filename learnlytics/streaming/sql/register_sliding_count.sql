-- Registrations per platform in 60 s windows every 6 s.
WITH r AS (SELECT p[1] AS uid, CASE p[2] WHEN '1' THEN 'PC' WHEN '2' THEN 'APP' ELSE 'Other' END AS platform,
    CASE WHEN regexp_matches(p[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END AS t
FROM (SELECT msg_id, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS p FROM register_feed) WHERE len(p) = 3),
w AS (
    SELECT platform, (epoch(t)::BIGINT // 6) * 6 - k * 6 AS ws FROM r, range(0, 10) AS g(k) WHERE t IS NOT NULL
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 60) * 1000000) AS window_end, platform, count(*) AS num
FROM w GROUP BY ws, platform
