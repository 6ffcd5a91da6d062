-- One row for each field that a quarantined record should have.
WITH fields AS (
    SELECT 'CUSTOMERS_RAW' AS source_table,
           unnest(['customer_id', 'customer_name', 'region']) AS field_name
    UNION ALL
    SELECT 'PRODUCTS_RAW', unnest(['product_id', 'product_name', 'category'])
    UNION ALL
    SELECT 'ORDERS_RAW', unnest(
        ['order_id', 'customer_id', 'product_id', 'order_date', 'quantity', 'sales_amount']
    )
)
SELECT source_table, field_name, rejected_at,
       json_extract_string(if(json_valid(raw_data), raw_data, '{}'), '$.' || field_name) AS raw_text
FROM rejected_records
JOIN fields USING (source_table)
