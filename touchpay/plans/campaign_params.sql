SELECT id, synced_at, coalesce((CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END), false) AS parsed,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.fbclid') END AS fbclid,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_source') END AS utm_source,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_medium') END AS utm_medium,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_campaign') END AS utm_campaign,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_content') END AS utm_content,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_term') END AS utm_term,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.ad_id') END AS ad_id,
       CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.ad_channel') END AS ad_channel,
       coalesce(
         CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.ad_id') END,
         CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_content') END,
         CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END) THEN json_extract_string(query_parameters, '$.utm_campaign') END
       ) AS attribution_key
FROM interaction_logs
