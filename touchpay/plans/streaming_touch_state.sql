WITH sess AS (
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
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at_pt DESC, root_session_id DESC) AS rn
    FROM collapsed
)
SELECT user_id, root_session_id, ad_attribution_id AS current_key, created_at_pt AS run_started_at
FROM ranked WHERE rn = 1
