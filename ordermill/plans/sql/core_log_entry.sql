SELECT 'CORE' AS layer_name, 'SUCCESS' AS status, count(*) AS rows_processed,
       0::BIGINT AS rows_rejected, NULL::VARCHAR AS error_message
FROM {{load_core}}
ANTI JOIN fact_order USING (order_id)
