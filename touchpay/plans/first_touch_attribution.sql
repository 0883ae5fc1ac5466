WITH cohort AS (
    SELECT user_id FROM guest_payments
    GROUP BY user_id, root_session_id
    HAVING count(DISTINCT order_id) >= 2
),
pay AS (
    SELECT DISTINCT p.user_id, p.email, p.order_id, p.payment_created_at_pt AS payment_date
    FROM payments p
    WHERE p.is_test_flag = 0 AND p.payment_status_inclusion_flag = 1 AND p.platform = 'storefront'
      AND p.user_id IN (SELECT user_id FROM cohort)
      AND p.payment_created_at_pt >= TIMESTAMP '2025-11-24 00:00:00'
      AND p.payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
),
sess AS (
    SELECT DISTINCT s.root_session_id, s.user_id, s.created_at_pt, s.ad_attribution_id
    FROM session_starts s
    WHERE s.user_id IS NOT NULL AND s.ad_attribution_id IS NOT NULL
      AND s.root_session_id IN (SELECT id FROM interaction_logs)
),
ranked AS (
    SELECT pay.*, sess.root_session_id, sess.ad_attribution_id, sess.created_at_pt AS touch_at,
           row_number() OVER (PARTITION BY pay.user_id, pay.email, pay.order_id, pay.payment_date
                              ORDER BY sess.created_at_pt, sess.root_session_id) AS rn
    FROM pay JOIN sess ON pay.user_id = sess.user_id
)
SELECT user_id, email, order_id, payment_date, root_session_id, ad_attribution_id, touch_at
FROM ranked WHERE rn = 1 AND touch_at <= payment_date
