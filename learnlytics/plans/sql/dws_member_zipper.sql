-- Payment history with cumulative amounts and validity ranges.
WITH
dwd_pcentermempaymoney AS (
    SELECT uid, paymoney, coalesce(siteid, 0) AS siteid, coalesce(vip_id, 0) AS vip_id, dt, dn
    FROM member_payments
),
dwd_vip_level AS (
    SELECT
        CASE WHEN json_exists(line, '$.vip_id') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.vip_id') THEN (line->>'$.vip_id') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.vip_id') THEN (line->>'$.vip_id') ELSE NULL END) AS BIGINT) END ELSE 0 END AS vip_id,
        CASE WHEN json_exists(line, '$.vip_level') THEN (line->>'$.vip_level') ELSE NULL END AS vip_level,
        CASE WHEN json_exists(line, '$.start_time') THEN (line->>'$.start_time') ELSE NULL END AS start_time,
        CASE WHEN json_exists(line, '$.end_time') THEN (line->>'$.end_time') ELSE NULL END AS end_time,
        CASE WHEN json_exists(line, '$.last_modify_time') THEN (line->>'$.last_modify_time') ELSE NULL END AS last_modify_time,
        CASE WHEN json_exists(line, '$.max_free') THEN (line->>'$.max_free') ELSE NULL END AS max_free,
        CASE WHEN json_exists(line, '$.min_free') THEN (line->>'$.min_free') ELSE NULL END AS min_free,
        CASE WHEN json_exists(line, '$.next_level') THEN (line->>'$.next_level') ELSE NULL END AS next_level,
        CASE WHEN json_exists(line, '$.operator') THEN (line->>'$.operator') ELSE NULL END AS operator,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'pcenterMemViplevel.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
daily AS (
    SELECT p.uid, p.dn, p.dt, CAST(sum(CASE WHEN regexp_matches(p.paymoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(p.paymoney AS DECIMAL(10,4)) END) AS DECIMAL(20,4)) AS paymoney, max(t.vip_level) AS vip_level
    FROM dwd_pcentermempaymoney p JOIN dwd_vip_level t ON p.vip_id = t.vip_id AND p.dn = t.dn
    GROUP BY p.uid, p.dn, p.dt
),
d AS (
    SELECT uid, dn, paymoney, vip_level, substr(dt, 1, 4) || '-' || substr(dt, 5, 2) || '-' || substr(dt, 7, 2) AS start_time FROM daily
)
SELECT
    uid,
    CAST(sum(coalesce(paymoney, 0)) OVER (PARTITION BY uid, dn ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,4)) AS paymoney,
    vip_level, start_time,
    coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), '9999-12-31') AS end_time,
    dn
FROM d
