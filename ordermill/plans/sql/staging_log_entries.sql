SELECT entity || '_STAGING' AS layer_name, 'SUCCESS' AS status, valid_rows AS rows_processed,
       rejected_rows AS rows_rejected, NULL::VARCHAR AS error_message
FROM {{valid_row_count}}
