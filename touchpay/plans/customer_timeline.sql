WITH events AS (
    SELECT DISTINCT user_id, 'visit' AS kind, root_session_id AS event_id, created_at_pt AS happened_at, ad_attribution_id
    FROM session_starts
    WHERE user_id IS NOT NULL AND root_session_id IN (SELECT id FROM interaction_logs)
    UNION ALL
    SELECT user_id, 'payment', payment_id, payment_created_at_pt, NULL
    FROM payments
    WHERE user_id IS NOT NULL AND is_test_flag = 0 AND payment_status_inclusion_flag = 1 AND platform = 'storefront'
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY happened_at, kind DESC, event_id)::INT AS position,
       kind, event_id, happened_at, ad_attribution_id
FROM events
