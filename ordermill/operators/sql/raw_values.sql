SELECT 'CUSTOMERS' AS entity, field_name, raw_text
FROM customers_raw
UNPIVOT INCLUDE NULLS (raw_text FOR field_name IN (customer_id, customer_name, region))
UNION ALL
SELECT 'PRODUCTS', field_name, raw_text
FROM products_raw
UNPIVOT INCLUDE NULLS (raw_text FOR field_name IN (product_id, product_name, category))
UNION ALL
SELECT 'ORDERS', field_name, raw_text
FROM orders_raw
UNPIVOT INCLUDE NULLS (
    raw_text FOR field_name
    IN (order_id, customer_id, product_id, order_date, quantity, sales_amount)
)
