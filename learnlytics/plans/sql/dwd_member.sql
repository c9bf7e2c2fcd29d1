-- Member profiles with name, password and phone masked.
SELECT
    uid, coalesce(ad_id, 0) AS ad_id, birthday, email,
    CASE WHEN length(fullname) > 0 THEN substr(fullname, 1, 1) || 'xx' END AS fullname,
    iconurl, lastlogin, mailaddr, memberlevel,
    CASE WHEN password IS NOT NULL THEN '******' END AS password,
    paymoney,
    CASE WHEN length(phone) >= 11 THEN substr(phone, 1, 3) || '*****' || substr(phone, 8, 4) END AS phone,
    qq, register, regupdatetime, unitname, userip, zipcode, dt, dn
FROM members
