-- Each page message with the province of its IP.
WITH e AS (SELECT msg_id, value->>'$.uid' AS uid, value->>'$.ip' AS ip FROM (SELECT msg_id, value FROM page_feed WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)),
n AS (
    SELECT *, CASE WHEN regexp_matches(ip, '^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$')
        AND CAST(split_part(ip, '.', 1) AS INT) <= 255 AND CAST(split_part(ip, '.', 2) AS INT) <= 255
        AND CAST(split_part(ip, '.', 3) AS INT) <= 255 AND CAST(split_part(ip, '.', 4) AS INT) <= 255
        THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
            + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ipn
    FROM e
),
p AS (
    SELECT n.*, string_split(r.region, '|')[3] AS rp FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.ip_start AND r.ip_end
)
SELECT msg_id, uid, ip, coalesce(rp, 'unknown') AS province FROM p
