-- Page transition counts.
SELECT last_page_id, page_id, next_page_id, count(*) AS num FROM (SELECT * FROM (SELECT msg_id, coalesce(value->>'$.uid', '') AS uid, coalesce(value->>'$.ip', '') AS ip,
    coalesce(value->>'$.last_page_id', '') AS last_page_id, coalesce(value->>'$.page_id', '') AS page_id,
    coalesce(value->>'$.next_page_id', '') AS next_page_id
FROM (SELECT msg_id, value FROM page_feed WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)) WHERE last_page_id <> '' AND page_id <> '' AND next_page_id <> '') GROUP BY ALL
