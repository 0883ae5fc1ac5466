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
logs AS (
    SELECT id, ip_address, server_name, url, query_parameters AS q
    FROM interaction_logs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
)
SELECT pay.user_id, pay.email, pay.order_id, pay.payment_date, iv.root_session_id,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.ad_channel') END AS ad_channel,
       (epoch_us(pay.payment_date) - epoch_us(iv.created_at_pt)) / 1000000.0 AS latency_seconds
FROM pay JOIN iv
  ON pay.user_id = iv.user_id
 AND pay.payment_date >= iv.created_at_pt AND pay.payment_date < iv.valid_to
LEFT JOIN logs ON logs.id = iv.root_session_id
