SELECT md5(CAST(user_id AS VARCHAR) || CAST(order_id AS VARCHAR)) AS pk_user_orders,
       count(DISTINCT (user_id, order_id)) AS pairs, count(*) AS payments
FROM payments
WHERE user_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (user_id, order_id)) >= 2
