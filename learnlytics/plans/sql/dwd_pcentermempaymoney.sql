-- Member payments with the raw amount text.
SELECT uid, paymoney, coalesce(siteid, 0) AS siteid, coalesce(vip_id, 0) AS vip_id, dt, dn
FROM member_payments
