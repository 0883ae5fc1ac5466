WITH visits AS (
    SELECT user_id, max((created_at_pt, root_session_id, ad_attribution_id)) AS v
    FROM session_starts
    WHERE user_id IS NOT NULL AND ad_attribution_id IS NOT NULL AND created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
      AND root_session_id IN (SELECT id FROM interaction_logs)
    GROUP BY user_id
)
SELECT user_id, v[2] AS root_session_id, v[3] AS ad_attribution_id, v[1] AS visited_at
FROM visits
WHERE v[1] >= TIMESTAMP '2025-11-24 00:00:00' AND NOT EXISTS (
    SELECT 1 FROM payments p
    WHERE p.user_id = visits.user_id AND p.is_test_flag = 0 AND p.payment_status_inclusion_flag = 1 AND p.platform = 'storefront'
      AND p.payment_created_at_pt >= v[1] AND p.payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00')
