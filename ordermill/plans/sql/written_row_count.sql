SELECT 'rejected_records' AS table_name, count(*) AS row_count FROM {{orders_rejects}}
UNION ALL
SELECT 'fact_order', count(*) FROM {{fact_new}}
