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
marked AS (
    SELECT *, lag(ad_attribution_id) OVER (
        PARTITION BY user_id ORDER BY created_at_pt, root_session_id) AS prev
    FROM sess
),
collapsed AS (
    SELECT * FROM marked WHERE prev IS NULL OR prev <> ad_attribution_id
),
iv AS (
    SELECT *, coalesce(lead(created_at_pt) OVER (
        PARTITION BY user_id ORDER BY created_at_pt, root_session_id),
        TIMESTAMP '2100-10-24 00:00:00') AS valid_to
    FROM collapsed
),
run AS (
    SELECT pay.user_id, pay.email, pay.order_id, pay.payment_date,
           iv.ad_attribution_id AS run_key, iv.created_at_pt AS run_started_at
    FROM pay JOIN iv ON pay.user_id = iv.user_id
     AND pay.payment_date >= iv.created_at_pt AND pay.payment_date < iv.valid_to
),
ranked AS (
    SELECT pay.user_id, pay.email, pay.order_id, pay.payment_date, sess.ad_attribution_id, sess.created_at_pt,
           row_number() OVER (PARTITION BY pay.user_id, pay.email, pay.order_id, pay.payment_date
                              ORDER BY sess.created_at_pt DESC, sess.root_session_id DESC) AS rn_last,
           row_number() OVER (PARTITION BY pay.user_id, pay.email, pay.order_id, pay.payment_date
                              ORDER BY sess.created_at_pt, sess.root_session_id) AS rn_first
    FROM pay JOIN sess ON pay.user_id = sess.user_id AND sess.created_at_pt <= pay.payment_date
)
SELECT pay.user_id, pay.email, pay.order_id, pay.payment_date, run.run_key, run.run_started_at,
       l.created_at_pt AS last_touch_at, f.ad_attribution_id AS first_key, f.created_at_pt AS first_touch_at
FROM pay
LEFT JOIN run ON run.user_id = pay.user_id AND run.email IS NOT DISTINCT FROM pay.email
             AND run.order_id = pay.order_id AND run.payment_date = pay.payment_date
LEFT JOIN ranked l ON l.rn_last = 1 AND l.user_id = pay.user_id AND l.email IS NOT DISTINCT FROM pay.email
             AND l.order_id = pay.order_id AND l.payment_date = pay.payment_date
LEFT JOIN ranked f ON f.rn_first = 1 AND f.user_id = pay.user_id AND f.email IS NOT DISTINCT FROM pay.email
             AND f.order_id = pay.order_id AND f.payment_date = pay.payment_date
