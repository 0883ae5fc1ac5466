WITH pay AS (
    SELECT payment_id, user_id, order_id, payment_created_at_pt FROM payments
    WHERE is_test_flag = 0 AND payment_status_inclusion_flag = 1 AND platform = 'storefront'
      AND user_id IS NOT NULL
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
SELECT pay.payment_id, pay.user_id, pay.order_id, pay.payment_created_at_pt, iv.root_session_id, iv.ad_attribution_id
FROM pay JOIN iv
  ON pay.user_id = iv.user_id
 AND pay.payment_created_at_pt >= iv.created_at_pt AND pay.payment_created_at_pt < iv.valid_to
