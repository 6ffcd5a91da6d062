WITH sales AS (
    SELECT 'CUSTOMERS' AS entity, customer_id AS natural_id, sales_amount
    FROM fact_order JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'PRODUCTS', product_id, sales_amount
    FROM fact_order JOIN dim_product USING (product_key)
)
SELECT entity, field_name, old_value, new_value, count(DISTINCT natural_id) AS moved_ids,
       count(sales_amount) AS orders, coalesce(sum(sales_amount), 0)::DECIMAL(22, 2) AS revenue
FROM {{dimension_change_preview}}
LEFT JOIN sales USING (entity, natural_id)
WHERE change_type = 'update' AND field_name IN ('region', 'category')
GROUP BY ALL
