SELECT row_number() OVER (ORDER BY end_time DESC, run_id DESC) AS position,
       * EXCLUDE (run_id, error_message)
FROM run_log
ORDER BY position
