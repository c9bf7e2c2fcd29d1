-- Registered members per adname, day and tenant.
WITH
dwd_member AS (
    SELECT
        uid, coalesce(ad_id, 0) AS ad_id, birthday, email,
        CASE WHEN length(fullname) > 0 THEN substr(fullname, 1, 1) || 'xx' END AS fullname,
        iconurl, lastlogin, mailaddr, memberlevel,
        CASE WHEN password IS NOT NULL THEN '******' END AS password,
        paymoney,
        CASE WHEN length(phone) >= 11 THEN substr(phone, 1, 3) || '*****' || substr(phone, 8, 4) END AS phone,
        qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
    FROM members
),
dwd_member_regtype AS (
    SELECT
        uid, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource,
        CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
        coalesce(websiteid, 0) AS websiteid, dt, dn
    FROM member_regtypes
),
dwd_pcentermempaymoney AS (
    SELECT uid, paymoney, coalesce(siteid, 0) AS siteid, coalesce(vip_id, 0) AS vip_id, dt, dn
    FROM member_payments
),
dwd_base_ad AS (
    SELECT
        CASE WHEN json_exists(line, '$.adid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.adid') THEN (line->>'$.adid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.adid') THEN (line->>'$.adid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS adid,
        CASE WHEN json_exists(line, '$.adname') THEN (line->>'$.adname') ELSE NULL END AS adname,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'baseadlog.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_base_website AS (
    SELECT
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.sitename') THEN (line->>'$.sitename') ELSE NULL END AS sitename,
        CASE WHEN json_exists(line, '$.siteurl') THEN (line->>'$.siteurl') ELSE NULL END AS siteurl,
        CASE WHEN json_exists(line, '$.delete') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.delete') THEN (line->>'$.delete') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.delete') THEN (line->>'$.delete') ELSE NULL END) AS BIGINT) END ELSE 0 END AS delete,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'baswewebsite.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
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
m AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY uid, dn, dt ORDER BY uid NULLS FIRST, ad_id NULLS FIRST, birthday NULLS FIRST, email NULLS FIRST, fullname NULLS FIRST, iconurl NULLS FIRST, lastlogin NULLS FIRST, mailaddr NULLS FIRST, memberlevel NULLS FIRST, password NULLS FIRST, paymoney NULLS FIRST, phone NULLS FIRST, qq NULLS FIRST, register NULLS FIRST, regupdatetime NULLS FIRST, unitname NULLS FIRST, userip NULLS FIRST, zipcode NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS rn
        FROM dwd_member
    ) WHERE rn = 1
),
r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY uid NULLS FIRST, appkey NULLS FIRST, appregurl NULLS FIRST, bdp_uuid NULLS FIRST, createtime NULLS FIRST, domain NULLS FIRST, isranreg NULLS FIRST, regsource NULLS FIRST, regsourcename NULLS FIRST, websiteid NULLS FIRST, dt NULLS FIRST, dn NULLS FIRST) AS rn
        FROM dwd_member_regtype
    ) WHERE rn = 1
),
a AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY adid, dn ORDER BY adid NULLS FIRST, adname NULLS FIRST, dn NULLS FIRST) AS rn
        FROM dwd_base_ad
    ) WHERE rn = 1
),
s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY siteid, dn ORDER BY siteid NULLS FIRST, sitename NULLS FIRST, siteurl NULLS FIRST, delete NULLS FIRST, createtime NULLS FIRST, creator NULLS FIRST, dn NULLS FIRST) AS rn
        FROM dwd_base_website
    ) WHERE rn = 1
),
pay AS (
    SELECT uid, dn, sum(CASE WHEN regexp_matches(paymoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(paymoney AS DECIMAL(10,4)) END) AS paymoney FROM dwd_pcentermempaymoney GROUP BY uid, dn
),
pt AS (
    SELECT DISTINCT p.uid, p.dn, t.* EXCLUDE (dn) FROM dwd_pcentermempaymoney p JOIN dwd_vip_level t ON p.vip_id = t.vip_id AND p.dn = t.dn
),
vip AS (
    SELECT uid, dn, max(vip_level) AS vip_level, min(start_time) AS vip_start_time, max(end_time) AS vip_end_time, max(last_modify_time) AS vip_last_modify_time, max(next_level) AS vip_next_level_max FROM pt GROUP BY uid, dn
),
lt AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY uid, dn ORDER BY vip_id NULLS FIRST, vip_level NULLS FIRST, start_time NULLS FIRST, end_time NULLS FIRST, last_modify_time NULLS FIRST, max_free NULLS FIRST, min_free NULLS FIRST, next_level NULLS FIRST, operator NULLS FIRST) AS rn
        FROM pt
    ) WHERE rn = 1
),
dws_member AS (
    SELECT
        m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password,
        CAST(pay.paymoney AS DECIMAL(20,4)) AS paymoney,
        m.phone, m.qq, m.register, m.regupdatetime, m.unitname, m.userip, m.zipcode,
        r.appkey, r.appregurl, r.bdp_uuid, r.createtime AS reg_createtime, r.domain, r.isranreg, r.regsource, r.regsourcename,
        a.adname, s.siteid, s.sitename, s.siteurl, s.delete AS site_delete, s.createtime AS site_createtime,
        s.creator AS site_creator, lt.vip_id, vip.vip_level, vip.vip_start_time, vip.vip_end_time, vip.vip_last_modify_time,
        lt.max_free AS vip_max_free, lt.min_free AS vip_min_free, vip.vip_next_level_max AS vip_next_level, lt.operator AS vip_operator,
        m.dt, m.dn
    FROM m
    LEFT JOIN r ON m.uid = r.uid AND m.dn = r.dn
    LEFT JOIN pay ON m.uid = pay.uid AND m.dn = pay.dn
    LEFT JOIN vip ON m.uid = vip.uid AND m.dn = vip.dn
    LEFT JOIN lt ON m.uid = lt.uid AND m.dn = lt.dn
    LEFT JOIN a ON m.ad_id = a.adid AND m.dn = a.dn
    LEFT JOIN s ON r.websiteid = s.siteid AND m.dn = s.dn
)
SELECT adname, count(*) AS num, dt, dn FROM dws_member GROUP BY adname, dt, dn
