SELECT * FROM dim_product ANTI JOIN products_stg USING (product_id)
UNION ALL
SELECT coalesce(
           product_key,
           (SELECT greatest(max(product_key), 0) FROM dim_product)
               + row_number() OVER (PARTITION BY product_key ORDER BY product_id)
       ),
       product_id, staged.product_name, staged.category, TIMESTAMP '2025-01-01 06:00:00'
FROM {{current_products}} AS staged
LEFT JOIN dim_product USING (product_id)
