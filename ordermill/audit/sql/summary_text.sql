WITH newest AS (
    SELECT DISTINCT ON (run_date, layer_name) end_time::DATE AS run_date, *
    FROM run_log
    WHERE status = 'SUCCESS'
    ORDER BY end_time DESC, run_id DESC
)
SELECT run_date,
       concat_ws(
           chr(10),
           'EXECUTION SUMMARY',
           '',
           'Customers Processed: '
               || coalesce(max(rows_processed) FILTER (layer_name = 'CUSTOMERS_STAGING'), 0),
           'Products Processed: '
               || coalesce(max(rows_processed) FILTER (layer_name = 'PRODUCTS_STAGING'), 0),
           'Orders Processed: '
               || coalesce(max(rows_processed) FILTER (layer_name = 'ORDERS_STAGING'), 0),
           'Rejected Records: '
               || coalesce(max(rows_rejected) FILTER (layer_name = 'ORDERS_STAGING'), 0),
           'Pipeline Status: SUCCESS'
       ) AS body
FROM newest
GROUP BY run_date
