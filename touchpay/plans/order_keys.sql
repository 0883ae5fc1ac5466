SELECT payment_id, user_id, order_id,
       md5(CAST(user_id AS VARCHAR) || CAST(order_id AS VARCHAR)) AS pk_user_orders
FROM payments
