-- Cart lines per course, day and tenant, with the lines whose order has a payment that day.
WITH cart AS (
    SELECT courseid, orderid, CASE WHEN regexp_matches(sellmoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(sellmoney AS DECIMAL(10,4)) END AS sellmoney, dt, dn
    FROM cart_lines
),
paid AS (SELECT DISTINCT orderid, dt, dn FROM course_payments),
flagged AS (
    SELECT c.*, (p.orderid IS NOT NULL) AS is_paid
    FROM cart c LEFT JOIN paid p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
)
SELECT courseid, dt, dn, count(*) AS lines, count(*) FILTER (WHERE is_paid) AS paid_lines,
    CAST(sum(sellmoney) AS DECIMAL(20,4)) AS sellmoney,
    CAST(sum(sellmoney) FILTER (WHERE is_paid) AS DECIMAL(20,4)) AS paid_sellmoney
FROM flagged
GROUP BY courseid, dt, dn
