-- Majors with their site and business line.
WITH
dwd_qz_major AS (
    SELECT
        CASE WHEN json_exists(line, '$.majorid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.majorid') THEN (line->>'$.majorid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS majorid,
        CASE WHEN json_exists(line, '$.businessid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS businessid,
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.majorname') THEN (line->>'$.majorname') ELSE NULL END AS majorname,
        CASE WHEN json_exists(line, '$.shortname') THEN (line->>'$.shortname') ELSE NULL END AS shortname,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.columm_sitetype') THEN (line->>'$.columm_sitetype') ELSE NULL END AS columm_sitetype,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzMajor.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_website AS (
    SELECT
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.sitename') THEN (line->>'$.sitename') ELSE NULL END AS sitename,
        CASE WHEN json_exists(line, '$.domain') THEN (line->>'$.domain') ELSE NULL END AS domain,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.multicastserver') THEN (line->>'$.multicastserver') ELSE NULL END AS multicastserver,
        CASE WHEN json_exists(line, '$.templateserver') THEN (line->>'$.templateserver') ELSE NULL END AS templateserver,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.multicastgateway') THEN (line->>'$.multicastgateway') ELSE NULL END AS multicastgateway,
        CASE WHEN json_exists(line, '$.multicastport') THEN (line->>'$.multicastport') ELSE NULL END AS multicastport,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzWebsite.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
dwd_qz_business AS (
    SELECT
        CASE WHEN json_exists(line, '$.businessid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.businessid') THEN (line->>'$.businessid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS businessid,
        CASE WHEN json_exists(line, '$.businessname') THEN (line->>'$.businessname') ELSE NULL END AS businessname,
        CASE WHEN json_exists(line, '$.sequence') THEN (line->>'$.sequence') ELSE NULL END AS sequence,
        CASE WHEN json_exists(line, '$.status') THEN (line->>'$.status') ELSE NULL END AS status,
        CASE WHEN json_exists(line, '$.creator') THEN (line->>'$.creator') ELSE NULL END AS creator,
        CASE WHEN json_exists(line, '$.createtime') THEN (line->>'$.createtime') ELSE NULL END AS createtime,
        CASE WHEN json_exists(line, '$.siteid') THEN CASE WHEN regexp_matches(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END, '^\s*-?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN json_exists(line, '$.siteid') THEN (line->>'$.siteid') ELSE NULL END) AS BIGINT) END ELSE 0 END AS siteid,
        CASE WHEN json_exists(line, '$.dt') THEN (line->>'$.dt') ELSE NULL END AS dt,
        CASE WHEN json_exists(line, '$.dn') THEN (line->>'$.dn') ELSE NULL END AS dn
    FROM dim_logs
    WHERE logfile = 'QzBusiness.log' AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)
SELECT m.majorid, m.businessid, m.siteid, m.majorname, m.shortname, m.status, m.sequence, m.creator AS major_creator,
    m.createtime AS major_createtime, b.businessname, w.sitename, w.domain, w.multicastserver, w.templateserver,
    w.multicastgateway, w.multicastport, m.dt, m.dn
FROM dwd_qz_major m
JOIN dwd_qz_website w ON m.siteid = w.siteid AND m.dn = w.dn AND m.dt = w.dt
JOIN dwd_qz_business b ON m.businessid = b.businessid AND m.dn = b.dn AND m.dt = b.dt
