SELECT entity, natural_id, field_name, if(old_value IS NULL, 'insert', 'update') AS change_type,
       old_value, new_value, load_seq
FROM (
    SELECT 'CUSTOMERS' AS entity, customer_id AS natural_id, load_seq,
           unnest(['customer_name', 'region']) AS field_name,
           unnest([dimension.customer_name, dimension.region]) AS old_value,
           unnest([staged.customer_name, staged.region]) AS new_value
    FROM {{current_customers}} AS staged
    LEFT JOIN dim_customer AS dimension USING (customer_id)
    UNION ALL
    SELECT 'PRODUCTS', product_id, load_seq,
           unnest(['product_name', 'category']),
           unnest([dimension.product_name, dimension.category]),
           unnest([staged.product_name, staged.category])
    FROM {{current_products}} AS staged
    LEFT JOIN dim_product AS dimension USING (product_id)
)
WHERE old_value IS DISTINCT FROM new_value
