WITH paid AS (
    SELECT user_id, order_id, payment_created_at_pt AS t
    FROM payments
    WHERE user_id IS NOT NULL AND is_test_flag = 0 AND payment_status_inclusion_flag = 1
      AND platform = 'storefront' AND payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
),
won AS (
    SELECT user_id, min(t) AS won_at,
           floor((epoch_us(TIMESTAMP '2025-12-01 00:00:00') - epoch_us(min(t))) / 604800000000.0)::INT AS weeks
    FROM paid GROUP BY user_id
),
marked AS (
    SELECT *, lag(ad_attribution_id) OVER (PARTITION BY user_id ORDER BY created_at_pt, root_session_id) AS prev
    FROM session_starts
    WHERE user_id IS NOT NULL AND ad_attribution_id IS NOT NULL AND root_session_id IN (SELECT id FROM interaction_logs)
),
held AS (
    SELECT w.user_id, max_by(m.root_session_id, (m.created_at_pt, m.root_session_id)) AS id
    FROM won w JOIN marked m ON m.user_id = w.user_id AND m.created_at_pt <= w.won_at
    WHERE m.prev IS NULL OR m.prev <> m.ad_attribution_id
    GROUP BY w.user_id
),
newest AS (
    SELECT id, max_by(CASE WHEN json_valid(query_parameters) THEN
        CASE WHEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) THEN query_parameters END
    END, synced_at) AS params
    FROM interaction_logs GROUP BY id
),
customers AS (
    SELECT w.*, n.params ->> '$.ad_channel' AS ad_channel
    FROM won w LEFT JOIN held h USING (user_id) LEFT JOIN newest n ON n.id = h.id
),
weekly AS (
    SELECT c.ad_channel, c.user_id, unnest(range(c.weeks))::INT AS week FROM customers c
),
bought AS (
    SELECT DISTINCT p.user_id, p.order_id, floor((epoch_us(p.t) - epoch_us(w.won_at)) / 604800000000.0)::INT AS week
    FROM paid p JOIN won w USING (user_id)
)
SELECT w.ad_channel, w.week, count(DISTINCT w.user_id) AS customers, count(DISTINCT b.user_id) AS buyers, count(b.order_id) AS orders
FROM weekly w LEFT JOIN bought b ON b.user_id = w.user_id AND b.week = w.week
GROUP BY w.ad_channel, w.week
