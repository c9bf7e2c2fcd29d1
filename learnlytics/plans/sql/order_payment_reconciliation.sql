-- Each order's cart lines against its payments, over all days.
WITH cart AS (
    SELECT orderid, dn, count(*) AS n, CASE WHEN count(m) = count(*) THEN CAST(sum(m) AS DECIMAL(20,4)) END AS total
    FROM (SELECT orderid, dn, CASE WHEN regexp_matches(sellmoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(sellmoney AS DECIMAL(10,4)) END AS m FROM (SELECT DISTINCT * FROM cart_lines)) GROUP BY orderid, dn
),
pay AS (
    SELECT orderid, dn, count(*) AS n, CASE WHEN count(m) = count(*) THEN CAST(sum(m) AS DECIMAL(20,4)) END AS total
    FROM (SELECT orderid, dn, CASE WHEN regexp_matches(paymoney, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(paymoney AS DECIMAL(10,4)) END AS m FROM (SELECT DISTINCT * FROM course_payments)) GROUP BY orderid, dn
),
both_sides AS (
    SELECT coalesce(c.orderid, p.orderid) AS orderid, coalesce(c.dn, p.dn) AS dn, coalesce(c.n, 0) AS cart_rows, c.total AS cart_total,
        coalesce(p.n, 0) AS payment_rows, p.total AS paid_total, CAST(p.total - c.total AS DECIMAL(20,4)) AS difference
    FROM cart c FULL JOIN pay p ON c.orderid = p.orderid AND c.dn = p.dn
)
SELECT *, CASE WHEN cart_rows = 0 THEN 'no cart' WHEN payment_rows = 0 THEN 'unpaid' WHEN difference IS NULL THEN 'unknown'
    WHEN difference = 0 THEN 'paid' WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS status
FROM both_sides
