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
)
SELECT CAST(pay.payment_date AS DATE) AS payment_day, count(*) AS payments,
       count(*) FILTER (WHERE m.user_id IS NOT NULL) AS attributed,
       count(*) FILTER (WHERE m.user_id IS NULL AND pay.user_id NOT IN (SELECT user_id FROM collapsed)) AS no_touch,
       count(*) FILTER (WHERE m.user_id IS NULL AND pay.user_id IN (SELECT user_id FROM collapsed)) AS before_first_touch,
       count(*) FILTER (WHERE m.user_id IS NOT NULL) / count(*) AS coverage
FROM pay
LEFT JOIN (
    SELECT DISTINCT pay.user_id, pay.email, pay.order_id, pay.payment_date
    FROM pay JOIN iv ON iv.user_id = pay.user_id
     AND pay.payment_date >= iv.created_at_pt AND pay.payment_date < iv.valid_to
) m ON m.user_id = pay.user_id AND m.email IS NOT DISTINCT FROM pay.email
   AND m.order_id = pay.order_id AND m.payment_date = pay.payment_date
GROUP BY 1
