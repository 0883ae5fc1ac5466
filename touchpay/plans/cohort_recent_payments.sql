WITH cohort AS (
    SELECT user_id FROM guest_payments
    GROUP BY user_id, root_session_id
    HAVING count(DISTINCT order_id) >= 2
)
SELECT DISTINCT
    md5(CAST(p.user_id AS VARCHAR) || CAST(p.order_id AS VARCHAR)) AS pk_user_orders,
    p.user_id, p.email, p.order_id, p.payment_created_at_pt AS payment_date
FROM payments p
WHERE p.is_test_flag = 0 AND p.payment_status_inclusion_flag = 1 AND p.platform = 'storefront'
  AND p.user_id IN (SELECT user_id FROM cohort)
  AND p.payment_created_at_pt >= TIMESTAMP '2025-11-24 00:00:00'
  AND p.payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
