SELECT *,
       format(
           E'EXECUTION SUMMARY\n\nCustomers Processed: {}\nProducts Processed: {}\n'
           || E'Orders Processed: {}\nRejected Records: {}\nPipeline Status: SUCCESS',
           customers, products, orders, rejected
       ) AS body
FROM (
    SELECT max(rows_processed) FILTER (layer_name = 'CUSTOMERS_STAGING') AS customers,
           max(rows_processed) FILTER (layer_name = 'PRODUCTS_STAGING') AS products,
           max(rows_processed) FILTER (layer_name = 'ORDERS_STAGING') AS orders,
           max(rows_rejected) FILTER (layer_name = 'ORDERS_STAGING') AS rejected
    FROM {{latest_run_per_layer}}
)
