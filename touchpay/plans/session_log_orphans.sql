SELECT DISTINCT 'session_without_log' AS kind, root_session_id AS id
FROM session_starts
WHERE root_session_id NOT IN (SELECT id FROM interaction_logs)
UNION ALL
SELECT DISTINCT 'log_without_session' AS kind, id
FROM interaction_logs
WHERE id NOT IN (SELECT root_session_id FROM session_starts)
