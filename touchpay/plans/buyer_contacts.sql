WITH cohort AS (
    SELECT user_id FROM guest_payments
    GROUP BY user_id, root_session_id
    HAVING count(DISTINCT order_id) >= 2
),
buyers AS (
    SELECT DISTINCT p.user_id FROM payments p
    WHERE p.is_test_flag = 0 AND p.payment_status_inclusion_flag = 1 AND p.platform = 'storefront'
      AND p.user_id IN (SELECT user_id FROM cohort)
      AND p.payment_created_at_pt >= TIMESTAMP '2025-11-24 00:00:00'
      AND p.payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
)
SELECT b.user_id, u.phone, u.customer_identifier, g.final_postal_code AS zipcode
FROM buyers b
LEFT JOIN (SELECT * FROM app_users WHERE platform = 'storefront') u ON b.user_id = u.user_id
LEFT JOIN user_geolocation g ON u.customer_identifier = g.customer_identifier
