WITH j AS (
    SELECT s.root_session_id, s.user_id, s.created_at_pt, l.query_parameters AS q
    FROM session_starts s JOIN interaction_logs l ON s.root_session_id = l.id
    WHERE s.user_id IS NOT NULL AND s.ad_attribution_id IS NOT NULL
)
SELECT date_trunc('hour', created_at_pt) AS hour_start,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.ad_channel') END AS ad_channel,
       count(DISTINCT root_session_id) AS sessions, count(DISTINCT user_id) AS users
FROM j GROUP BY 1, 2
