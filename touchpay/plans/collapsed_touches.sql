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
logs AS (
    SELECT id, ip_address, server_name, url, query_parameters AS q
    FROM interaction_logs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
)
SELECT c.user_id, c.root_session_id, c.created_at_pt, c.ad_attribution_id,
       logs.ip_address, logs.server_name, logs.url,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.fbclid') END AS fbclid,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.utm_source') END AS utm_source,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.utm_medium') END AS utm_medium,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.utm_campaign') END AS utm_campaign,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.utm_content') END AS utm_content,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.utm_term') END AS utm_term,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.ad_id') END AS ad_id,
       CASE WHEN (CASE WHEN json_valid(logs.q) THEN (CASE WHEN json_type(logs.q) = 'OBJECT' THEN len(json_keys(logs.q)) = len(list_distinct(json_keys(logs.q))) ELSE true END) ELSE false END) THEN json_extract_string(logs.q, '$.ad_channel') END AS ad_channel
FROM collapsed c LEFT JOIN logs ON logs.id = c.root_session_id
