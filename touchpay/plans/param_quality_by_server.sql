SELECT server_name, count(*) AS logs,
       count(*) FILTER (WHERE query_parameters IS NULL) AS missing,
       count(*) FILTER (WHERE query_parameters IS NOT NULL AND NOT coalesce((CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END), false)) AS invalid,
       count(*) FILTER (WHERE CASE WHEN (CASE WHEN json_valid(query_parameters) THEN (CASE WHEN json_type(query_parameters) = 'OBJECT' THEN len(json_keys(query_parameters)) = len(list_distinct(json_keys(query_parameters))) ELSE true END) ELSE false END)
                                   THEN coalesce(json_extract_string(query_parameters, '$.ad_id'),
                                                 json_extract_string(query_parameters, '$.utm_content'),
                                                 json_extract_string(query_parameters, '$.utm_campaign')) IS NULL
                                   ELSE false END) AS unkeyed
FROM interaction_logs
GROUP BY server_name
