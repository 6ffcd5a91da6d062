SELECT * EXCLUDE (reject_id) FROM rejected_records
UNION ALL
SELECT *, TIMESTAMP '2025-01-01 06:00:00' FROM {{orders_rejects}}
