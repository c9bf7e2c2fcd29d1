-- Funnel conversion between pages 1, 2 and 3.
WITH c AS (SELECT page_id, count(*) AS num FROM (SELECT * FROM (SELECT msg_id, coalesce(value->>'$.uid', '') AS uid, coalesce(value->>'$.ip', '') AS ip,
    coalesce(value->>'$.last_page_id', '') AS last_page_id, coalesce(value->>'$.page_id', '') AS page_id,
    coalesce(value->>'$.next_page_id', '') AS next_page_id
FROM (SELECT msg_id, value FROM page_feed WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)) WHERE last_page_id <> '' AND page_id <> '' AND next_page_id <> '') GROUP BY page_id),
s AS (SELECT * FROM (VALUES (0, '1'), (1, '2'), (2, '3')) t(step, page_id)),
j AS (SELECT s.step, s.page_id, coalesce(c.num, 0) AS num FROM s LEFT JOIN c ON s.page_id = c.page_id),
l AS (SELECT *, lag(num) OVER (ORDER BY step) AS prev FROM j)
SELECT page_id, num,
    CASE WHEN step = 0 THEN '100%' WHEN prev = 0 THEN '0%' ELSE format('{:,}', CAST(round_even(num * 100.0 / prev, 0) AS BIGINT)) || '%' END AS jump_rate
FROM l
