WITH cohort AS (
    SELECT DISTINCT user_id FROM (
        SELECT user_id, root_session_id FROM guest_payments WHERE user_id IS NOT NULL
        GROUP BY user_id, root_session_id HAVING count(DISTINCT order_id) >= 2
    )
), pays AS (
    SELECT user_id, email, order_id, payment_created_at_pt AS payment_date, min(loaded_at) AS arrived_at
    FROM payments
    WHERE is_test_flag = 0 AND payment_status_inclusion_flag = 1 AND platform = 'storefront'
      AND payment_created_at_pt >= TIMESTAMP '2025-11-24 00:00:00' AND payment_created_at_pt < TIMESTAMP '2025-12-01 00:00:00'
      AND user_id IN (SELECT user_id FROM cohort)
    GROUP BY ALL
), sessions AS (
    SELECT DISTINCT s.root_session_id, s.user_id, s.created_at_pt, s.ad_attribution_id, l.synced_at
    FROM session_starts s
    JOIN (SELECT id, min(synced_at) AS synced_at FROM interaction_logs GROUP BY id) l ON l.id = s.root_session_id
    WHERE s.user_id IS NOT NULL AND s.ad_attribution_id IS NOT NULL
), seen AS (
    SELECT p.*, s.root_session_id, s.created_at_pt, s.ad_attribution_id, k.answer
    FROM pays p JOIN sessions s ON s.user_id = p.user_id AND s.created_at_pt <= p.payment_date
    JOIN (VALUES ('initial'), ('final')) k(answer) ON k.answer = 'final' OR s.synced_at <= p.arrived_at
), starts AS (
    SELECT *, lag(ad_attribution_id) OVER (
        PARTITION BY answer, user_id, email, order_id, payment_date ORDER BY created_at_pt, root_session_id
    ) IS NOT DISTINCT FROM ad_attribution_id AS goes_on
    FROM seen
), answers AS (
    SELECT answer, user_id, email, order_id, payment_date,
           arg_max({'id': root_session_id, 'key': ad_attribution_id}, {'t': created_at_pt, 'id': root_session_id}) AS run
    FROM starts WHERE NOT goes_on GROUP BY ALL
)
SELECT p.user_id, p.email, p.order_id, p.payment_date, p.arrived_at,
       i.run.id AS initial_session_id, i.run.key AS initial_key, f.run.id AS final_session_id, f.run.key AS final_key,
       CASE WHEN i.run.id IS NOT DISTINCT FROM f.run.id THEN 'unchanged' WHEN i.run.id IS NULL THEN 'added'
            WHEN i.run.key = f.run.key THEN 'moved' ELSE 'rekeyed' END AS revision
FROM pays p
LEFT JOIN answers i ON i.answer = 'initial' AND i.user_id = p.user_id AND i.email IS NOT DISTINCT FROM p.email
     AND i.order_id = p.order_id AND i.payment_date = p.payment_date
LEFT JOIN answers f ON f.answer = 'final' AND f.user_id = p.user_id AND f.email IS NOT DISTINCT FROM p.email
     AND f.order_id = p.order_id AND f.payment_date = p.payment_date
