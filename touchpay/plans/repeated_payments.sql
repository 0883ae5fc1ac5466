SELECT min(payment_id) AS first_payment_id, order_id, user_id, payment_created_at_pt,
       count(*) AS copies, list(payment_id ORDER BY payment_id) AS payment_ids
FROM payments
GROUP BY user_id, order_id, email, payment_created_at_pt, payment_amount, currency,
         is_test_flag, payment_status_inclusion_flag, platform
HAVING count(*) >= 2
