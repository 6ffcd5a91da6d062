SELECT first(reject_id ORDER BY rejected_at, reject_id) AS reject_id,
       source_table, raw_data, reject_reason,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at,
       count(*) AS times_logged, count(DISTINCT rejected_at::DATE) AS days_logged
FROM rejected_records
GROUP BY source_table, raw_data, reject_reason
