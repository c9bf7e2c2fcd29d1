-- Order payments typed.
SELECT orderid, CASE WHEN regexp_matches(discount, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(discount AS DECIMAL(10,4)) END AS discount, CASE WHEN regexp_matches(paymoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(paymoney AS DECIMAL(10,4)) END AS paymoney, CASE WHEN regexp_matches(createtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(createtime, '%Y-%m-%d %H:%M:%S') END AS createtime, dt, dn FROM course_payments
