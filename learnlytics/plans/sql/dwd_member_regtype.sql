-- Registration channels with the channel decoded.
SELECT
    uid, appkey, appregurl, bdp_uuid, createtime, domain, isranreg, regsource,
    CASE regsource WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' WHEN '4' THEN 'WeChat' ELSE 'other' END AS regsourcename,
    coalesce(websiteid, 0) AS websiteid, dt, dn
FROM member_regtypes
