-- Cart lines per course, day and tenant.
SELECT courseid, dt, dn, count(*) AS lines FROM cart_lines GROUP BY courseid, dt, dn
