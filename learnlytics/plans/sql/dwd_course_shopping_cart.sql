-- Cart lines typed.
SELECT courseid, orderid, coursename, CASE WHEN regexp_matches(discount, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(discount AS DECIMAL(10,4)) END AS discount, CASE WHEN regexp_matches(sellmoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(sellmoney AS DECIMAL(10,4)) END AS sellmoney, CASE WHEN regexp_matches(createtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(createtime, '%Y-%m-%d %H:%M:%S') END AS createtime, dt, dn FROM cart_lines
