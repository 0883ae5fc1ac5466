WITH pay AS (
    SELECT p.user_id, p.payment_amount, p.payment_created_at_pt AS payment_date,
           coalesce(upper(trim(p.currency, ' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11))), 'USD') AS currency
    FROM payments p
    WHERE p.is_test_flag = 0 AND p.payment_status_inclusion_flag = 1 AND p.platform = 'storefront'
      AND p.user_id IS NOT NULL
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
SELECT iv.ad_attribution_id, pay.currency, count(*) AS payments,
       count(DISTINCT pay.user_id) AS buyers, sum(pay.payment_amount) AS revenue
FROM pay JOIN iv
  ON pay.user_id = iv.user_id
 AND pay.payment_date >= iv.created_at_pt AND pay.payment_date < iv.valid_to
GROUP BY iv.ad_attribution_id, pay.currency
