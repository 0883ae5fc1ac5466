WITH j AS (
    SELECT s.root_session_id, s.guest_id, s.user_id, s.created_at_pt, s.ad_attribution_id,
           l.ip_address, l.server_name, l.url, l.query_parameters AS q
    FROM session_starts s JOIN interaction_logs l ON s.root_session_id = l.id
    WHERE s.user_id IS NOT NULL AND s.ad_attribution_id IS NOT NULL
),
f AS (
    SELECT root_session_id, guest_id, user_id, created_at_pt, ad_attribution_id, ip_address, server_name, url,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.fbclid') END AS fbclid,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.utm_source') END AS utm_source,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.utm_medium') END AS utm_medium,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.utm_campaign') END AS utm_campaign,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.utm_content') END AS utm_content,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.utm_term') END AS utm_term,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.ad_id') END AS ad_id,
       CASE WHEN (CASE WHEN json_valid(q) THEN (CASE WHEN json_type(q) = 'OBJECT' THEN len(json_keys(q)) = len(list_distinct(json_keys(q))) ELSE true END) ELSE false END) THEN json_extract_string(q, '$.ad_channel') END AS ad_channel
    FROM j
)
SELECT *, coalesce(ad_id, utm_content, utm_campaign) AS derived_key FROM f
