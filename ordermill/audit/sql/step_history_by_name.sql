SELECT row_number() OVER (ORDER BY start_time DESC, run_id DESC)::INTEGER AS position,
       run_id, layer_name AS name, status AS state, error_message, start_time, end_time
FROM run_log
WHERE layer_name = 'CORE'
ORDER BY position
LIMIT 10
