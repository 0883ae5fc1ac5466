SELECT user_id, root_session_id, count(DISTINCT order_id) AS orders
FROM guest_payments
GROUP BY user_id, root_session_id
HAVING count(DISTINCT order_id) >= 2
