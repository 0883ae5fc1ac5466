SELECT id, ip_address, server_name, url, query_parameters, user_agent, logged_at, synced_at
FROM interaction_logs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
